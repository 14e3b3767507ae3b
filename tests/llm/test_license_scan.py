from railgap.llm.queries import document_licenses
from tests.llm.corpus import (
    assert_same_rows,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    write_documents,
)

# Text snippets that do not appear in the license templates. The names in them are fictional.
HELD_OUT_CASES = {
    "// Licensed under the Apache License,\n"
    '// Version 2.0 (the "License"); you may not use this file': "Apache",
    "Widgetry is open source software, made available under the MIT license.": "MIT",
    "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU "
    "General Public License as published by\n"
    "# the Free Software Foundation, either version 2 of the License": "GPL",
    "The library comes under the GNU Lesser General Public License, version 2.1 or later.": "LGPL",
    "Photos are shared under CC BY-SA 3.0.": "CC-BY-SA",
    "Text is available under CC BY 2.5.": "CC-BY",
    "/* SPDX-License-Identifier: BSD-2-Clause */": "BSD",
    "Copyright 2019 Example Works. All Rights Reserved. Licensed under the MIT License.": "MIT,proprietary",
    "Released under the Frobnitz Community License.": "unknown",
    "SPDX-License-Identifier: Zlib": "unknown",
    "The public library is open to all, and the software course is free of charge.": "",
    "He was fined for fishing without a license.": "",
    "Apache helicopters flew under the clouds.": "",
}
LICENSE_BY_PHRASE = {
    "Apache License": "Apache",
    "CC BY-NC": "CC-BY-NC",
    "GNU General": "GPL",
    "MIT License": "MIT",
    "rights reserved": "proprietary",
}


def test_classifies_held_out_snippets_by_license_family(spark, tmp_path):
    embedded_cases = [
        (
            f"{generate_text(seed, 40)}.\n{snippet}\n\n{generate_text(-seed, 3000)}",
            family,
        )
        for seed, (snippet, family) in enumerate(HELD_OUT_CASES.items())
    ]
    cases = list(enumerate([*HELD_OUT_CASES.items(), *embedded_cases]))
    data_dir = write_documents(
        tmp_path, [(doc_id, text) for doc_id, (text, _) in cases] + edge_case_rows()
    )
    expected = [(doc_id, family) for doc_id, (_, family) in cases] + [
        (row[0], "") for row in edge_case_rows()
    ]
    assert_same_rows(
        document_licenses(spark, data_dir).select("doc_id", "licenses"), expected
    )


def test_detects_all_license_notices_in_sample(spark, city):
    expected = [
        (
            row[0],
            ",".join(
                family
                for phrase, family in LICENSE_BY_PHRASE.items()
                if phrase in (row[1] or "")
            ),
        )
        for row in read_sample_rows(city)
    ]
    assert_same_rows(
        document_licenses(spark, city).select("doc_id", "licenses"), expected
    )

"""Reference phrases used to train the licence classifier and verify its predictions."""

# Per licence family: the standard notice or opening sentence, the title, and common short forms.
NOTICES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
        "Apache License, Version 2.0, January 2004",
        "under the Apache 2.0 license",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
        "The MIT License (MIT)",
        "under the MIT License",
        "under the terms of the MIT license",
        "SPDX-License-Identifier: MIT",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license",
        "BSD 3-Clause License",
        "under the BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted",
        "under the ISC License",
        "SPDX-License-Identifier: ISC",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
        "under the Mozilla Public License",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    **{
        family: (
            f"you can redistribute it and/or modify it under the terms of the GNU {name} License as "
            "published by the Free Software Foundation",
            f"GNU {name} License, Version 3",
            f"under the GNU {name} License, version 3",
            f"under the GNU {family}",
            f"SPDX-License-Identifier: {family}-3.0",
        )
        for family, name in {
            "GPL": "General Public",
            "LGPL": "Lesser General Public",
            "AGPL": "Affero General Public",
        }.items()
    },
    **{
        family: (
            f"under a Creative Commons {name} 4.0 International License",
            f"under {family} 4.0",
        )
        for family, name in {
            "CC-BY": "Attribution",
            "CC-BY-SA": "Attribution-ShareAlike",
            "CC-BY-ND": "Attribution-NoDerivatives",
            "CC-BY-NC": "Attribution-NonCommercial",
            "CC-BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "CC-BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
        }.items()
    },
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain under CC0 1.0 Universal",
    ),
    "proprietary": (
        "All rights reserved",
        "Proprietary and confidential: unauthorized copying of this file is strictly prohibited",
    ),
}

# Prefixes for phrases that start with "under".
GRANT_PREFIXES = (
    "Licensed",
    "Released",
    "Distributed",
    "Available",
    "This work is licensed",
    "This software is published",
)

# Grant templates for licences outside the known families, with a placeholder for the licence name.
OTHER_GRANT_TEMPLATES = (
    "under the {} License",
    "under the {} Public License, version 1.0",
    "under the terms of the {} license agreement",
    "under a {} licence",
    "Use of this source code is governed by the {} license",
    "SPDX-License-Identifier: {}",
)

# Sentences that use licence vocabulary but do not grant a licence.
HARD_NEGATIVES = (
    "She lost her driving license under the bridge",
    "He studied at MIT and moved to the Apache reservation",
    "The general public is not permitted to use the source of the river",
    "All seats are reserved, and the rights of the public are subject to conditions",
    "The gnu is a lesser known animal that was released into the wild",
    "Version 2.0 of the software was published with documentation, free of charge",
    "The bar is licensed to sell wine under the terms of the lease",
    "A creative foundation distributed copies of the work in the commons",
)

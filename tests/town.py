"""Synthetic test data for a small town, with a range of deliberate data quality issues."""

import datetime
import json
import math
import random
import unicodedata
from decimal import Decimal

from railgap.schemas import AGE_BAND_COLUMNS, HOUR_COLUMNS

START_TIME = datetime.datetime(2026, 2, 2, tzinfo=datetime.UTC)

STOP_NAMES = [
    *(
        "Market",
        "market ",
        " MARKET",
        "Émile",
        "émile",
        "시장",
        unicodedata.normalize("NFD", "시장"),
    ),
    *(
        "Gate, north",
        '"Old" mill',
        "Back\\slash\\",
        "Two\nlines",
        "Two\r\nlines",
        "#1",
        " ",
        "",
        None,
    ),
]
ZONE_NAMES = ["Hill", "Hill", "hill", "Hill ", "강변", "*", "", None]
HOTSPOT_COORDINATES = (127.0625, 37.5625)


def stop(code: str, lon, lat, name="Stop", node_id=None) -> dict:
    return {
        "stops_no": code,
        "stops_nm": name,
        "xcrd": lon,
        "ycrd": lat,
        "node_id": node_id,
    }


def station_row(code: str, lon, lat, line="1") -> dict:
    return {
        "bldn_id": code,
        "bldn_nm": f"Station {code}",
        "line_nm": line,
        "lot": lon,
        "lat": lat,
    }


def zone(code: str, x, y, name="Zone", area=1e6) -> dict:
    return {
        "adstrd_cd": code,
        "adstrd_nm": name,
        "xcnts_value": x,
        "ydnts_value": y,
        "relm_ar": area,
    }


def ridership_row(
    stop_id, month="202501", route="R1", published_date="20250203", **hourly_counts
) -> dict:
    keys = {
        "stops_id": stop_id,
        "use_ym": month,
        "rte_no": route,
        "reg_ymd": published_date,
    }
    return keys | dict.fromkeys(HOUR_COLUMNS, 0.0) | hourly_counts


def population_row(zone_code, total, day="20250101", hour="00") -> dict:
    population = None if total is None else Decimal(total)
    return {
        "stdr_de_id": day,
        "tmzon_pd_se": hour,
        "adstrd_code_se": zone_code,
        "tot_lvpop_co": population,
    }


def response_body(service: str, records: list[dict], total_count: int) -> str:
    rows = [
        {field.upper(): _to_json_value(value) for field, value in r.items()}
        for r in records
    ]
    return json.dumps(
        {
            service: {
                "list_total_count": total_count,
                "RESULT": {"CODE": "OK"},
                "row": rows,
            }
        }
    )


def api_page_row(
    page_id,
    pull_id,
    service,
    start_idx,
    page_size,
    body,
    status=200,
    minute=0.0,
    period=None,
) -> dict:
    return {
        "page_id": page_id,
        "pull_id": pull_id,
        "service_name": service,
        "period_key": period,
        "start_idx": start_idx,
        "end_idx": start_idx + page_size - 1,
        "fetched_at": START_TIME + datetime.timedelta(minutes=minute),
        "http_status": status,
        "body_text": body,
    }


def _to_json_value(value):
    encode_as_string = isinstance(value, Decimal) or (
        isinstance(value, float) and not math.isfinite(value)
    )
    return str(value) if encode_as_string else value


def _random_grid_point(rng: random.Random) -> tuple[float, float]:
    """Return a random (lon, lat) on a 1/256-degree grid, whose binary fractions produce many exact distance ties."""
    return 127 + rng.randrange(20) / 256, 37.5 + rng.randrange(20) / 256


def _generate_stops(rng: random.Random) -> list[dict]:
    rows = []
    for stop_number in range(240):
        off_grid_point = (127 + rng.random() / 12, 37.5 + rng.random() / 12)
        coords = [
            HOTSPOT_COORDINATES,
            _random_grid_point(rng),
            _random_grid_point(rng),
            off_grid_point,
        ][stop_number % 4]
        rows.append(
            stop(
                f"{stop_number:04}",
                *coords,
                rng.choice(STOP_NAMES),
                f"9{stop_number:04}",
            )
        )
    rows += [
        stop(f"{240 + n:04}", 127.1 + n / 1024, 37.6, "Long Road") for n in range(12)
    ]
    outlier_coords = [(0.0, 0.0), (0.0, 0.0), (37.5, 127.0), (-73.9, 40.7), (4e5, 2e5)]
    invalid_coords = [(None, 37.5), (math.nan, 37.5), (127.0, math.inf)]
    rows += [
        stop(f"{252 + n:04}", *coords)
        for n, coords in enumerate(outlier_coords + invalid_coords)
    ]
    rows += [
        stop("0003", *_random_grid_point(rng), rng.choice(STOP_NAMES))
        for _ in range(30)
    ]
    rows += [row | {"stops_nm": "Renamed"} for row in rng.sample(rows, 8)] + rng.sample(
        rows, 8
    )
    return [*rows, stop("0999", 127.01, 37.51, "No buses")]


def _generate_stations() -> list[dict]:
    rows = [
        station_row("02", 127 + 2 / 256, 37.5 + 2 / 256),
        station_row("01", 127 + 6 / 256, 37.5 + 2 / 256),
        *(
            station_row(f"1{line}", 127 + 2 / 256, 37.5 + 12 / 256, str(line))
            for line in range(5)
        ),
        station_row("20", 127 + 16 / 256, 37.5, None),
        station_row("21", 128.0, 38.0, "Far"),
        station_row("22", None, 37.5, "Lost"),
        station_row("23", 127.0, math.nan),
    ]
    return rows + rows[:2]


def _generate_zones(rng: random.Random) -> list[dict]:
    rows = [
        zone(
            f"Z{n:02}",
            2e5 + rng.randrange(7000),
            4.445e5 + rng.randrange(9000),
            name,
            area,
        )
        for n, (name, area) in enumerate(
            zip(ZONE_NAMES * 2, [1e6, 2.5e6, 0.0, None] * 4)
        )
    ]
    colocated_zone = rows[1] | {"adstrd_cd": "Z20", "adstrd_nm": "Twin"}
    return [
        *rows,
        colocated_zone,
        zone("Z21", None, 4.5e5),
        zone("Z22", math.nan, 4.5e5),
    ]


def _generate_ridership(rng: random.Random) -> list[dict]:
    months = ["202411", "202412", "202501", "202502", "202504", "202505"] * 5
    rows = []
    for i in range(1500):
        stop_number = 0 if i % 3 == 0 else rng.randrange(260)
        hourly_counts = {
            column: float(rng.choice([0, 5, 5, 400]))
            for column in rng.sample(HOUR_COLUMNS, 6)
        }
        if stop_number % 41 == 5 or rng.random() < 0.05:
            hourly_counts["hr_7_on"] = None
        if rng.random() < 0.03:
            hourly_counts["hr_9_off"] = -900.0
        stop_id = rng.choice(
            [f"{stop_number:04}"] * 40
            + [None, str(stop_number), f"9{stop_number:04}", ""]
        )
        route = rng.choice(
            [f"R{stop_number % 4}-{stop_number // 24 + offset}" for offset in (0, 1)]
            * 20
            + [None]
        )
        month = rng.choice([*months, "202513", "2025-01", "202501\n", "", None])
        published_date = rng.choice(["20250203", "20250410", "20250611", "soon", None])
        rows.append(
            ridership_row(stop_id, month, route, published_date, **hourly_counts)
        )
    return rows + rng.sample(rows, 40) + [ridership_row("0007", hr_8_on=3.0)] * 25


def _generate_population(rng: random.Random) -> list[dict]:
    rows = []
    for zone_code in [f"Z{n:02}" for n in range(12)] + ["Z20", "Z21", "Z99", None]:
        for day in ["20241231", "20250101", "20250104", "20250105", "20250301"]:
            for hour in range(24):
                if rng.random() < (0.98 if zone_code == "Z03" else 0.15):
                    continue
                band_pop = Decimal(rng.randrange(10**6)).scaleb(-4)
                total = rng.choice(
                    [band_pop * 28] * 20
                    + [band_pop * 28 + Decimal("0.01"), band_pop, -band_pop, None]
                )
                row = population_row(
                    zone_code, total, day, f"{hour:02}"
                ) | dict.fromkeys(AGE_BAND_COLUMNS, band_pop)
                rows.append(
                    row | ({"male_f0t9_lvpop_co": None} if rng.random() < 0.1 else {})
                )
    invalid_times = [
        ("20250231", "00"),
        ("2025-01-01", "01"),
        ("", "02"),
        (None, "03"),
        ("20250302", "24"),
    ]
    rows += [
        population_row("Z00", "7.5", day, hour)
        for day, hour in [*invalid_times, ("20250101", "7")]
    ]
    rows += [
        population_row("Z12", None),
        population_row("Z13", "-3.9"),
        population_row("Z01", "1", "20250104", "05"),
    ]
    return rows + rng.sample(rows, 30)


def _generate_fetch_log(
    rng: random.Random, records_by_service: dict[str, list[dict]]
) -> list[dict]:
    rows, pull_id, page_size = [], 0, 5
    for service, records in records_by_service.items():
        period = {"ridership": "202501", "living_population": "20250101"}.get(service)
        for offset in range(0, len(records), 23):
            pull_id = pull_id + 100
            batch = records[offset : offset + 23]
            root_key = service if period else rng.choice([service, service.title()])
            for start_idx in range(1, len(batch) + 2 * page_size, page_size):
                page = batch[start_idx - 1 : start_idx - 1 + page_size]
                valid_body = (
                    response_body(root_key, page, len(batch))
                    if page
                    else '{"RESULT": {"CODE": "NONE"}}'
                )
                invalid_bodies = [
                    None,
                    "",
                    "<html>",
                    "[]",
                    "{}",
                    valid_body[:-9],
                    valid_body + "}",
                    f'{{"{service}": 1}}',
                ]
                invalid_bodies += [
                    f'{{"{service}": {{"row": "[]"}}}}',
                    response_body(root_key, page[:2], len(batch)),
                ]
                for _ in range(rng.choice([1] * 20 + [0, 2, 3])):
                    body = (
                        rng.choice(invalid_bodies) if rng.random() < 0.1 else valid_body
                    )
                    status = rng.choice([200, 200, 200, 503, None])
                    minute = rng.randrange(120) * 5
                    page_args = (
                        service,
                        start_idx,
                        page_size,
                        body,
                        status,
                        minute,
                        period,
                    )
                    rows.append(api_page_row(len(rows) + 1, pull_id, *page_args))
        rows.append(
            api_page_row(
                len(rows) + 1, pull_id + 1, service, 1, 1000, None, None, 0, period
            )
        )
    return rng.sample(rows, len(rows))


def _generate_revision(
    rng: random.Random, rows: list[dict], numeric_col: str
) -> list[dict]:
    revised_rows = []
    for row in rows:
        revised_value = row[numeric_col] and row[numeric_col] + type(row[numeric_col])(
            "0.0078125"
        )
        changes = (
            [{numeric_col: revised_value}] * 3
            + [{numeric_col: text} for text in ("n/a", "", "*")]
            + [{"note": ""}]
        )
        revised_rows.append(row | rng.choice([{}] * 12 + changes))
    return revised_rows


def _files() -> list[dict]:
    stop_files = [
        '\N{BOM}STOPS_NO,STOPS_NM,XCRD,YCRD\r\n001,"a,""b""\r\nc", 1.5 ,1e2\r\n\r\n002,,NaN,1.5d\r\n',
        'YCRD,EXTRA,STOPS_NO,STOPS_NM\n.5,x, 003 ,back\\\n"1,5",,004,""\nshort,row\n1,2,3,4,5\n-2.,,005,끝',
        "\n\nSTOPS_NO\n006\n006\n \n",
        f'STOPS_NO,STOPS_NM\n007,"{"long, " * 20_000}"\n',
        "STOPS_NO,STOPS_NM,XCRD,YCRD\n",
        "\N{BOM}",
        "",
    ]
    header = "ADSTRD_CD,ADSTRD_NM,XCNTS_VALUE,YDNTS_VALUE,RELM_AR\n"
    zone_files = [
        f"{header}01,Hill,200000,500000,big\n{header}02,,1.97736E5,451636,12\n03,Lost,Infinity,1,1\n",
        f"{header}+1,Sign,197186,457344,1234567890123456789\n0,Few,1\n0,Empty,,457344,0\n",
    ]
    dataset_files = [("bus_stops", text) for text in stop_files] + [
        ("zone_areas", text) for text in zone_files
    ]
    return [
        {
            "file_id": file_id,
            "dataset_name": dataset,
            "file_name": f"{file_id}.csv",
            "file_text": text,
        }
        for file_id, (dataset, text) in enumerate(dataset_files)
    ]


def _generate_scenarios() -> list[dict]:
    scenarios = [
        (0.3, 0.4, 0.3, []),
        (0.0, 0.0, 0.0, None),
        (1.0, 0.0, 0.0, ["Hill", "Hill", None, "강변"]),
        (None, 0.1, None, ["*", ""]),
        (0.1, 0.7, 0.8, [None]),
        (0.0, 1.0, 0.5, ["Atlantis"]),
        (0.0, 0.0, 1.0, ["hill"]),
    ]
    columns = ("scenario_id", "raw_w_pop", "raw_w_on", "raw_w_dist", "selected_zones")
    return [
        dict(zip(columns, (scenario_id, *scenario)))
        for scenario_id, scenario in enumerate(scenarios)
    ]


def generate_town_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {
        "bus_stops": _generate_stops(rng),
        "subway_stations": _generate_stations(),
        "zone_areas": _generate_zones(rng),
        "ridership": _generate_ridership(rng),
        "living_population": _generate_population(rng),
    }
    new_stops = [stop(f"05{n:02}", *_random_grid_point(rng)) for n in range(30)]
    station_updates = [
        station_row("30", 127.07, 37.53),
        station_row("01", 127.04, 37.57),
        station_row("30", "*", 37.0),
    ]
    records_by_service = {
        "bus_stops": _generate_revision(
            rng, [*new_stops, *tables["bus_stops"]], "xcrd"
        ),
        "subway_stations": [*tables["subway_stations"], *station_updates] * 3,
        "zone_areas": _generate_revision(rng, tables["zone_areas"] * 4, "relm_ar"),
        "ridership": _generate_revision(
            rng, rng.sample(tables["ridership"], 500), "hr_0_on"
        ),
        "living_population": _generate_revision(
            rng,
            [
                population_row("Z02", "5", "20250601"),
                *rng.choices(tables["living_population"], k=200),
            ],
            "tot_lvpop_co",
        ),
    }
    extra_tables = {
        "api_pages": _generate_fetch_log(rng, records_by_service),
        "csv_files": _files(),
        "weight_scenarios": _generate_scenarios(),
    }
    return tables | extra_tables

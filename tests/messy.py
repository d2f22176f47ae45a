"""Generate small random input tables with frequent ties, nulls, duplicates and overlapping intervals.

All names, values and malformed response bodies are synthetic test data.
"""

import json
import random
from datetime import timedelta

from tests.support import utc_timestamp, municipality, profile, response, sample

SITES = [f"S{number:02d}" for number in range(36)] + ["Ö 😀", " ", "a/b%s"]
LOAD_TIMESTAMPS = [
    "2025-07-16T02:00",
    "2025-07-20T02:00",
    "2025-07-20T02:00:00.000001",
    "2025-07-27T02:00",
    "2025-08-03T23:59",
]
MUNICIPALITY_REGIONS = {
    "Håbo": "East",
    "Habo": "South",
    "Övre Ås": "East",
    'Lilla, "Viken" ': "North",
    "Ängen": "Ödemark",
}
ALIASES = {
    "Övre-Ås": "Övre Ås",
    "Gamla": "Övre-Ås",
    "Borta": "Atlantis",
    "Ängen": "Habo",
}
MUNICIPALITY_NAMES = [*MUNICIPALITY_REGIONS, *MUNICIPALITY_REGIONS, *ALIASES]
MUNICIPALITY_NAMES += [
    " Håbo\u00a0",
    "\tHabo",
    "HÅBO",
    "Ha\u030abo",
    "Hxbo",
    "Övre Å😀",
    "",
    " ",
    None,
]
TEMPERATURES = [
    "17.5",
    "18",
    " 9.25\t",
    "17,5",
    "",
    "NaN",
    "-infinity",
    "-99",
    "-2",
    "40",
    "-0.5",
    "1.9e1",
]
TEMPERATURES += ["1d", ".", None]
CODES = [0, 1, 1, 1, 2, 3, 9, None]
COUNTS = [0, 1, 10, 10, 35, 120, 900, 24_000, -1, None]
PREFIXES = [None, None, "<", ">", "", "="]
FAILED_RESPONSES = [(500, '{"error": 500}'), (None, None), (200, ""), (200, None)]
FAILED_RESPONSES += [(200, '{"results": [{'), (200, "[]"), (200, "{} x")]
VALID_TIMESTAMPS = [
    "1999-12-31T23:59:59Z",
    "2000-01-01T00:00:00Z",
    "2025-07-01T10:00:00Z",
    "2025-07-12T12:00:00Z",
    "2025-07-12T14:00:00+02:00",
    "2025-07-15T12:00:00.000001Z",
    "2025-07-15T12:00:00.000002Z",
    "2025-07-19T23:30:00-01:00",
    "2025-07-25T12:00:00Z",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2025-07-14",
    "2025-07-14T10:00:00",
    "2025-02-30T10:00:00Z",
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    contents_by_site = {
        site: [_random_profile_content(rng) for _ in range(2)] for site in SITES
    }
    profiles, classifications = _random_profile_history(rng, contents_by_site)
    return {
        "raw_results": [
            *_random_results(rng),
            sample("never listed", "2025-07-01", algal=3),
        ],
        "raw_profiles": [*profiles, profile("never listed")],
        "raw_classifications": classifications,
        "municipality_master": [
            municipality(name, region) for name, region in MUNICIPALITY_REGIONS.items()
        ],
        "municipality_aliases": [
            {"source_name": name, "canonical_name": canonical_name}
            for name, canonical_name in ALIASES.items()
        ],
        "listing_responses": _random_listings(rng),
        "profile_responses": _random_responses(
            rng,
            lambda site, _: rng.choice(
                [*contents_by_site[site], contents_by_site[site][0]]
            ),
        ),
        "result_responses": _random_responses(
            rng,
            lambda _, load_index: _random_list_field(
                rng, "results", lambda: _random_result_record(rng, load_index)
            ),
        ),
        "forecast_responses": _random_responses(
            rng,
            lambda *_: _random_list_field(
                rng, "forecasts", lambda: _random_forecast(rng)
            ),
        ),
        "service_replies": _random_replies(rng),
    }


def _random_results(rng: random.Random) -> list[dict]:
    rows = [sample(site, "2025-07-12T12:00", 4, None, None) for site in SITES[:20]]
    for _ in range(1500):
        start = utc_timestamp(
            f"{rng.randint(2018, 2025)}-{rng.choice(['01-01', '05-20', '05-20', '06-05'])}"
        )
        offset = timedelta(
            days=rng.choice([-1, 0, 1, 7, 14, 15, 29, 30]),
            microseconds=rng.choice([0, 0, 0, 1, -1]),
        )
        rows.append(
            sample(
                rng.choice([SITES[0], rng.choice(SITES), rng.choice([*SITES, "gone"])]),
                (start + offset).isoformat(),
                rng.choice([3, 4, 4, 5, 6, None]),
                rng.choice(CODES),
                rng.choice(CODES),
                escherichia_coli_count=rng.choice(COUNTS),
                escherichia_coli_prefix=rng.choice(PREFIXES),
                intestinal_enterococci_count=rng.choice(COUNTS),
                intestinal_enterococci_prefix=rng.choice(PREFIXES),
                water_temp=rng.choice(TEMPERATURES),
                _load_id=f"{start + timedelta(days=rng.choice([10, 40, 400])):%Y%m%d}",
            )
        )
    return rows + [
        {**row, "_row_id": f"copy of {row['_row_id']}"} for row in rng.sample(rows, 60)
    ]


def _random_profile_content(rng: random.Random) -> dict:
    def random_coordinate(base: float, spread: float) -> str | None:
        edge_case = rng.choice([None, "NaN", "18,1", "591234", f" {base} ", f"{base}"])
        return (
            edge_case if rng.random() < 0.15 else f"{base + rng.random() * spread:.5f}"
        )

    classifications = [
        {
            "year": rng.choice([2021, 2022, 2023, 2024, None]),
            "qualityClassId": rng.choice([0, 1, 2, 4, 7, 8, None]),
        }
        for _ in range(rng.randint(0, 5))
    ]
    bathing_water = {
        "name": rng.choice(["Badet", 'Udden "norra"', "", None]),
        "waterTypeId": rng.choice([1, 1, 3, 3, 3, 9, None]),
        "euType": rng.choice([True, False, None]),
        "municipality": {"name": rng.choice(MUNICIPALITY_NAMES)},
        "samplingPointPosition": {
            "longitude": random_coordinate(18.0, 0.12),
            "latitude": random_coordinate(59.0, 0.02),
        },
    }
    flags = {name: rng.choice([True, False, None]) for name in ("algae", "cyano")}
    return {
        "bathingWater": bathing_water,
        **flags,
        "lastFourClassifications": classifications,
    }


def _random_profile_history(
    rng: random.Random, contents_by_site: dict[str, list[dict]]
) -> tuple[list[dict], list[dict]]:
    boundaries = [
        utc_timestamp(f"{year}-{day}")
        for year in (2022, 2023, 2024)
        for day in ("01-01", "05-20", "06-19")
    ]
    profiles, classifications = [], []
    for site in SITES[:-4]:
        for content_index, content in enumerate(contents_by_site[site]):
            row_id, bathing_water = f"{site}:{content_index}", content["bathingWater"]
            fields = {
                "_row_id": row_id,
                "municipality": bathing_water["municipality"]["name"],
                "water_type": bathing_water["waterTypeId"],
                "bathing_water__name": bathing_water["name"],
                "bathing_water__eu_type": bathing_water["euType"],
                "algae": content["algae"],
                "cyano": content["cyano"],
                **bathing_water["samplingPointPosition"],
            }
            for valid_from in rng.sample(boundaries, rng.randint(1, 4)):
                validity = {
                    "_valid_from": valid_from,
                    "_valid_to": rng.choice(
                        [None, rng.choice(boundaries), boundaries[-1]]
                    ),
                }
                profiles.append(profile(site, **fields, **validity))
            classifications += [
                {
                    "_parent_id": row_id,
                    "_list_idx": i,
                    "year": entry["year"],
                    "quality_class_id": entry["qualityClassId"],
                }
                for i, entry in enumerate(content["lastFourClassifications"])
            ]
    return profiles, classifications


def _random_listings(rng: random.Random) -> list[dict]:
    def random_record(site: str) -> dict:
        def random_advisory() -> dict:
            ends_at = rng.choice(
                [
                    None,
                    "soon",
                    "2024-06-19T00:00:00Z",
                    "2025-08-03T23:59:00Z",
                    "2025-09-01T00:00:00Z",
                ]
            )
            starts_at = rng.choice(
                [
                    None,
                    "2024-05-20T00:00:00Z",
                    "2024-05-20T02:00:00+02:00",
                    "2025-06-05T00:00:00Z",
                ]
            )
            return {
                "typeId": rng.choice([1, None]),
                "startsAt": starts_at,
                "endsAt": ends_at,
                "description": "Avoid",
            }

        advisories = (
            _random_list_field(rng, "advisories", random_advisory)
            if rng.random() < 0.4 or site == SITES[0]
            else {}
        )
        bathing_water = {"id": site, "name": rng.choice(["Badet"] * 6 + [None])}
        return {"id": "outdated", "bathingWater": bathing_water, **advisories}

    rows = [
        response(
            load_ts,
            None,
            {"waters": [random_record(site) for site in rng.choices(SITES, k=25)]},
        )
        for load_ts in LOAD_TIMESTAMPS
        for _ in range(3)
    ]
    records_without_id = [
        {},
        {"bathingWater": {"name": "No id"}},
        {"bathingWater": {"id": ""}},
    ]
    rows += [
        response(LOAD_TIMESTAMPS[1], None, {"waters": records_without_id}),
        response("2025-07-21T02:00", None, None, 503),
    ]
    return rows + rows[:2]


def _random_responses(rng: random.Random, make_body) -> list[dict]:
    rows = []
    for load_index, load_ts in enumerate(LOAD_TIMESTAMPS):
        for site in SITES:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                status = 200
                body = json.dumps(
                    make_body(site, load_index), sort_keys=rng.random() < 0.5, indent=1
                )
                if rng.random() < 0.2:
                    status, body = rng.choice(FAILED_RESPONSES)
                rows.append(response(load_ts, site, body, status))
    return rows + rng.sample(rows, 15)


def _random_list_field(rng: random.Random, name: str, make_element) -> dict:
    return rng.choice(
        [
            {},
            {name: None},
            *[{name: [make_element() for _ in range(rng.randint(0, 6))]}] * 6,
        ]
    )


def _random_result_record(rng: random.Random, load_index: int) -> dict:
    available_timestamps = VALID_TIMESTAMPS[: [5, 7, 7, 9, 9][load_index]]
    record = {
        "takenAt": rng.choice(available_timestamps * 3 + INVALID_TIMESTAMPS),
        "algalId": rng.choice([3, 4, 4, 4]),
    }
    if rng.random() < 0.4:
        record |= {
            "waterTemp": rng.choice(TEMPERATURES),
            "escherichiaColiPrefix": rng.choice(PREFIXES),
        }
    schema_drift_fields = [
        {"labCode": 12},
        {"salinity": 4, "extra": {"a": [1]}},
        {"salinity": 4.5, "analysedAt": "2025-07-20T01:00:00+01:00", "extra": True},
        {"labCode": "L12", "never": None},
    ]
    return record | rng.choice([{}, *schema_drift_fields[:load_index]])


def _random_forecast(rng: random.Random) -> dict:
    valid_at = rng.choice(VALID_TIMESTAMPS + INVALID_TIMESTAMPS)
    return {
        "validAt": valid_at,
        "waterTemp": rng.choice(TEMPERATURES),
        "windSpeed": rng.choice([3, 4.5]),
    }


def _random_replies(rng: random.Random) -> list[dict]:
    path_templates = [
        "bathing-waters/{}/profiles/",
        "bathing-waters/{}/results/",
        "forecasts/?bathingWaterId={}",
    ]
    statuses = [200, 200, 403, 501, None, None, 429, 500, 502, 503, 504, 504]
    return [
        {
            "request_path": path,
            "attempt": attempt,
            "status": rng.choice(statuses),
            "body": rng.choice([f"#{attempt}", None]),
        }
        for path in (
            template.format(site) for site in SITES for template in path_templates
        )
        for attempt in range(8)
        if rng.random() < 0.92
    ]

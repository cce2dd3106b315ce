"""Small synthetic input tables with deliberately corrupted records.

The data is far dirtier and more skewed than real data: one league, team, pairing and fixture each
account for a large share of the rows, kick-off timestamps often tie, and any field may be null.
"""

import json
from functools import cache
from random import Random

from tests.building import at, make_fixture, make_api_item, make_pull, make_snapshot
from touchline.schemas import (
    FIXTURE_STATE_COLUMNS,
    INTEGER_FIELDS,
    ITEM_FIELDS,
    SILVER_COLUMNS,
)

_SEASONS = {
    (700, 2023): (150, ["2024-01-05", "2024-02-05", "2024-02-20", "2024-03-01"]),
    (700, 2022): (40, ["2023-05-01"]),
    (7000, 2023): (40, ["2023-08-10", "2024-3-7", "manual"]),
    (7000, 2022): (30, ["2023-05-01", "2023-08-05"]),
    (7001, 2023): (12, ["007", "a/b c%:é"]),
    (7002, 2023): (1, [""]),
}
_STATUSES = ["FT"] * 16 + ["NS"] * 4 + ["ft", "FT ", "AET", "PST", "1H", "HT", "2H"]
_GOALS = [0, 0, 1, 1, 1, 2, 2, 3, 4] * 4 + [-1, 100, 101]
_NAMES = [
    *("Ashby", " ashby ", "ÁSHBY", "Звезда", "", " ", "null", "#1", "😀", "～"),
    *(
        '"Old", Ground',
        "Gate\nB\\C",
        "two\r\nlines",
        "return\ronly",
        "ends\\",
        '""',
        "x" * 5000,
    ),
]
_NUMBERS = [
    *("{}.0", " {} ", "0{}", "+{}", "{}e0", "{}0e-1"),
    *("{}.5", "{}+2", "{},0", "", "n/a", "9" * 20),
]
_DATES = [
    *(
        "TBD",
        "",
        "2023-02-30",
        "2023-08-05",
        "05/08/2023 18:00",
        "2023-08-05T25:00:00Z",
    ),
    *("2023-03-12 02:30:00", "2023-08-05T18:00:00.250-03:30", "2023-11-05T01:30:00"),
]


@cache
def messy_tables() -> dict[str, list[dict]]:
    """Return the rows of every input table, keyed by table name."""
    rng = Random(5)
    seasons = {
        key: _generate_season(rng, *key, size) for key, (size, _) in _SEASONS.items()
    }
    seasons[7003, 2023] = _generate_season(rng, 7003, 2023, 10)
    return {
        "silver_fixtures": _generate_silver_rows(rng, seasons),
        "fixture_updates": _generate_updates(rng, seasons),
        "bronze_snapshots": _generate_snapshots(rng, seasons),
        "api_pulls": _generate_pulls(rng, seasons),
        "staged_fixtures": _generate_staged_rows(rng, seasons),
        "lake_objects": _generate_object_listing(rng),
        "season_tasks": _generate_tasks(rng, seasons),
    }


def _generate_season(rng: Random, league: int, season: int, size: int) -> list[dict]:
    return [_generate_fixture(rng, league, season, 2**53 + i) for i in range(size)]


def _generate_fixture(rng: Random, league: int, season: int, fixture_id: int) -> dict:
    teams = [rng.choice([1, 1, 1, 2, 3, 4]), rng.choice([2, 2, 2, 3, 4, 5, 6, 7, 8])]
    rng.shuffle(teams)
    kick_off = at(rng.randrange(30) - 20 * (2023 - season), hours=rng.choice([0, 0, 6]))
    row = make_fixture(
        0, *teams, rng.choices(_GOALS, k=2), league=league, season=season
    ) | {
        "fixture_ts_utc": kick_off,
        "fixture_date_utc": kick_off.isoformat(),
        "league_season": rng.choice([season] * 20 + [season + 1]),
        "status_short": rng.choice(_STATUSES),
        "status_elapsed": rng.randrange(1, 121),
        "score_ht_home": rng.randrange(2),
        "score_ht_away": rng.randrange(2),
        **{
            name: rng.choice(_NAMES)
            for name in ("home_team", "away_team", "venue_name")
        },
    }
    null_fields = {name: None for name in SILVER_COLUMNS if rng.random() < 0.03}
    return row | null_fields | {"fixture_id": fixture_id}


def _mutate_fixture(rng: Random, row: dict, mutation_rate: float) -> dict:
    replacement = _generate_fixture(
        rng, row["league"], row["season"], row["fixture_id"]
    )
    return row | {
        name: replacement[name]
        for name in FIXTURE_STATE_COLUMNS
        if rng.random() < mutation_rate
    }


def _generate_silver_rows(rng: Random, seasons: dict) -> list[dict]:
    rows = []
    for key, (_, partition_dates) in _SEASONS.items():
        for dt in partition_dates:
            sampled_rows = [
                _mutate_fixture(rng, row, 0.02)
                for row in seasons[key]
                if rng.random() < 0.9
            ]
            rows += [
                row | {"dt": dt}
                for row in [*sampled_rows, seasons[key][0] | {"fixture_id": None}]
            ]
    return rows


def _generate_updates(rng: Random, seasons: dict) -> list[dict]:
    polled_fixtures = [
        row for fixtures in seasons.values() for row in fixtures[:60] for _ in range(3)
    ]
    polled_fixtures += [polled_fixtures[0]] * 150
    rng.shuffle(polled_fixtures)
    rows = []
    for update_id, row in enumerate(polled_fixtures):
        hours = rng.choice([-48, 0, 1, 2, 2, 3, 4, 5, 7, 100])
        fetched_at = (row["fixture_ts_utc"] or at()) + (at(hours=hours) - at())
        delay = at(hours=rng.choice([-1, 0, 0, 0, 4, 22, 200])) - at()
        poll = _mutate_fixture(rng, row, 0.1) | {
            "update_id": update_id,
            "fetched_at": fetched_at,
        }
        if 0 <= hours <= 1:
            poll["status_short"] = rng.choice(["1H", "HT", "2H"])
        if rng.random() < 0.03:
            poll["fixture_id"] = None
        rows.append(poll | {"received_at": fetched_at + delay})
    return rows + rng.choices(rows, k=60)


def _generate_dirty_fields(rng: Random, row: dict, corruption_rate: float) -> dict:
    fields = {name: row.get(name) for name, _, _ in ITEM_FIELDS}
    for name in INTEGER_FIELDS:
        if fields[name] is not None and rng.random() < corruption_rate:
            fields[name] = rng.choice(_NUMBERS).format(fields[name])
    if rng.random() < 3 * corruption_rate:
        fields["fixture_date_utc"] = rng.choice(_DATES)
    return fields


def _generate_api_items(rng: Random, rows: list[dict], corruption_rate: float) -> list:
    items = []
    for row in rng.choices(rows, k=len(rows) // 2 + 1):
        item = make_api_item(
            **_generate_dirty_fields(
                rng, _mutate_fixture(rng, row, 0.05), corruption_rate
            )
        )
        if rng.random() < 2 * corruption_rate:
            item[rng.choice(list(item))] = rng.choice(
                [None, {}, [], [{"id": 3}], "none", 7]
            )
        if rng.random() < 2 * corruption_rate:
            item["a.b"] = {
                "": {"deep": {"deeper": {"deepest": rng.choice([True, 1.5, [{}]])}}}
            }
        items.append(
            rng.choice([None, 0, "withheld", [item]])
            if rng.random() < corruption_rate
            else item
        )
    return items


def _generate_snapshots(rng: Random, seasons: dict) -> list[dict]:
    rows = []
    for (league, season), fixtures in seasons.items():
        for dt in ["2023-05-01", "2024-03-01", "tmp", "2024-3-7", None]:
            corruption_rate = rng.choice([0, 0.04])
            for snapshot_id in "abc":
                items = _generate_api_items(rng, fixtures, corruption_rate)
                payload_variants = [
                    {"data": {"response": items}},
                    {"data": items},
                    {"response": items},
                    items,
                ]
                document = rng.choice(
                    [
                        *payload_variants,
                        *payload_variants,
                        {"data": None, "response": items},
                        3,
                    ]
                )
                text = json.dumps(
                    document, indent=rng.choice([None, 1]), ensure_ascii=False
                )
                body = text.encode()
                parseable_bodies = [
                    body,
                    b"\xef\xbb\xbf" + body,
                    body.replace(b"A", b"\xfeA\xef\xbf\xbd"),
                ]
                malformed_bodies = (
                    [b"", body[:-2], body + b" 1"] if corruption_rate else []
                )
                rows.append(
                    make_snapshot(
                        rng.choice(parseable_bodies * 3 + malformed_bodies),
                        snapshot_id,
                        league,
                        season,
                        dt,
                    )
                )
    return [*rows, make_snapshot({"response": []}, "a", 7001, 2023, "2024-03-02")]


def _generate_pulls(rng: Random, seasons: dict) -> list[dict]:
    rows = []
    for pull_id in range(90):
        league, season = rng.choice(list(seasons))
        items = _generate_api_items(rng, seasons[league, season], 0.03)
        body = json.dumps({"response": items}, indent=rng.choice([None, 1]))
        responses = [(200, body)] * 8
        responses += [(200, json.dumps(items)), (200, body[:-1]), (200, body + "]")]
        responses += [(200, "null"), (200, None), (200, "")]
        responses += [(None, None), (429, "{}"), (502, "é😀" * 200)]
        http_status, body = rng.choice(responses)
        fetched_at = at(
            hours=rng.choice([0, 5, 6]), microseconds=rng.choice([0, 1, 999_999, 10**6])
        )
        status = rng.choice([None, "FT", 'a "}'])
        overrides = {
            "league": league,
            "season": season,
            "http_status": http_status,
            "body": body,
        }
        rows.append(make_pull(pull_id, [], fetched_at, status=status, **overrides))
    return rows + rng.choices(rows, k=20)


def _generate_staged_rows(rng: Random, seasons: dict) -> list[dict]:
    rows = []
    for (league, season), fixtures in seasons.items():
        for snapshot_id in "ab":
            snapshot = make_snapshot(b"", snapshot_id, league, season)
            for position, row in enumerate(rng.choices(fixtures, k=len(fixtures))):
                fields = _generate_dirty_fields(
                    rng, _mutate_fixture(rng, row, 0.05), 0.1
                )
                string_fields = {
                    name: str(value)
                    for name, value in fields.items()
                    if value is not None
                }
                rows.append(snapshot | string_fields | {"item_pos": position})
    return rows + rng.choices(rows, k=30)


def _generate_object_listing(rng: Random) -> list[dict]:
    path_segments = [
        ["bronze", "silver", "features"] * 4 + ["Bronze", "gold"],
        ["fixtures"] * 12 + ["teams"],
        [
            f"league={league}"
            for league in ("700", "0700", "7000", "7001", "7002", "x", "9" * 19)
        ],
        [f"season={season}" for season in range(2015, 2024)],
        ["dt=2024-01-05", "dt=2024-02-05", "dt=2024-99-99"] * 4
        + [
            "dt=manual",
            "dt=",
            "dt=2024-3-7",
            "old/dt=2024-03-01",
            "dt=tmp/dt=2024-03-02",
            "loose",
        ],
        [
            "",
            "a.json",
            "checks.json",
            "fixtures_sample.csv",
            "features_sample.csv",
            "x/checks.json",
        ]
        + ["fixtures.parquet", "features.parquet"] * 2,
    ]
    keys = sorted(
        {"/".join(rng.choice(choices) for choices in path_segments) for _ in range(900)}
    )
    return [
        {"object_key": k, "size_bytes": rng.randrange(999), "last_modified": at()}
        for k in keys
    ]


def _generate_tasks(rng: Random, seasons: dict) -> list[dict]:
    partition_dates = [
        None,
        "",
        "2023-05-01",
        "2024-03-01",
        "tmp",
        "2024-3-7",
        "007",
        "7",
    ]
    requests = [(*key, dt) for key in [*seasons, (1, 2023)] for dt in partition_dates]
    return [
        {"task_id": task_id, "league": league, "season": season, "dt": dt}
        | {"requested_at": at(hours=rng.choice([0, 5, 6]))}
        for task_id, (league, season, dt) in enumerate(requests)
    ]

"""Test data generators and helpers. All data, including the corrupted text, is synthetic."""

import json
import os
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.tables import SCHEMAS, get_table_path

START = datetime(2024, 3, 9, 22)

_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}

USERS = [
    "1",
    "2",
    "3",
    "7",
    "007",
    "7 ",
    "10",
    "11",
    "12",
    "13",
    "14",
    "",
    "-",
    "用户",
    None,
]
IPS = [f"192.0.2.{n}" for n in range(1, 25)] + [
    "198.51.100.9",
    "::1",
    "unknown",
    "",
    None,
]
GOODS = ["7", "007", "8", "9", "10", "11", "12", "13", "404"]
KEYWORDS = [
    *(
        "umbrella",
        "umbrela",
        "umbrellas",
        "ummbrella",
        "umbrelal",
        "Umbrella",
        "big umbrella",
    ),
    *(
        "雨伞",
        "雨伞𠀀",
        "雨伞￥",
        "c++",
        "100%",
        "a_b",
        ".*",
        "",
        "a&page=2",
        '"quoted"\\',
    ),
    "x" * 300,
]
WATCHED = ["UMBRELLA", "umbrella", "a", "伞", "月球车", *KEYWORDS[8:15]]
SEXES = ["男", "男", "女", "男 ", "", "M", None]
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "/",
        "/pay",
        "/pay/",
        "/pay/7/",
        "/payment/8",
        "/Pay/7",
        "/season",
        "/index.html",
    ),
    *(
        "/item/7.html?ref=1",
        "/item/x.html",
        "/item/7xhtml",
        "/store/3/",
        "/store/３",
        "/𠀀𠀀",
    ),
]
PRICES = [
    *(
        "100",
        "100",
        "250",
        "+100",
        "0100",
        "-12",
        "0",
        "999",
        None,
        "",
        " 12",
        "12.50",
        "1e2",
    ),
    *("１２", "12\n", "9" * 21),
]
# Event gaps and arrival delays in seconds, chosen as boundary values for every threshold.
EVENT_GAPS = [
    0,
    0,
    0.5,
    1,
    2,
    5,
    59,
    60,
    61,
    299,
    300,
    301,
    900,
    1799,
    1800,
    1801,
    3600,
    86400,
]
DELAYS = [0, 0.25, 1, 1, 2, 2, 30, 300, 599, 600, 600.001, 601, -1, 3 * 86400]


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_event(
    user: str | None, seconds: float, url: str, ip: str = IPS[0], delay: float = 1
) -> tuple:
    """Build an `access_events` row."""
    return user, ip, at(seconds), url, at(seconds + delay)


def make_location_response(
    city: str | None, x: str | None = "114.05", y: str | None = "22.55"
) -> str:
    """Build a JSON response body for `location_docs`."""
    content = {
        "address_detail": {"city": city, "province": "广东省"},
        "point": {"x": x, "y": y},
    }
    return json.dumps({"content": content, "status": 0})


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows; `schema` is a DDL string or the name of an input table."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema([(name, _TYPES[type_name]) for name, type_name in columns])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def add_file(
    data_dir: str | Path, name: str, rows: Sequence[tuple], days_old: int = 0
) -> None:
    """Append rows to a table as a Parquet file, by default newer than the existing files."""
    table_dir = Path(get_table_path(str(data_dir), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    temp_file = table_dir / ".unfinished"
    pq.write_table(make_arrow_table(name, rows), temp_file)
    os.utime(temp_file, (START.timestamp() + file_index - 86_400 * days_old,) * 2)
    temp_file.rename(table_dir / f"part-{file_index:03d}.parquet")


def uncommit_last_batch(output: str) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(output).glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    for name, rows in tables.items():
        add_file(data_dir, name, rows)
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for all input tables, with events sorted by arrival time."""
    rng = random.Random(seed)
    lines = _generate_lines(rng)
    log_rows = [
        (n, f"web-{n % 2}", f"{n % 5}.log", line) for n, line in enumerate(lines)
    ]
    return {
        "access_events": sorted(_events(rng), key=lambda row: row[-1]),
        "access_log": log_rows + _generate_outage(len(log_rows)),
        "log_messages": _generate_messages(rng, _generate_lines(rng)),
        "replay_actions": _generate_actions(rng),
        "goods_prices": _generate_writes(
            rng, GOODS[:-1] + GOODS[:1] * 4 + ["", None], PRICES
        ),
        "user_profiles": _generate_writes(rng, USERS[:5] + USERS[7:], SEXES),
        "location_docs": _generate_writes(
            rng, IPS[:20] + IPS[-3:], _generate_location_responses()
        ),
        "ip_list": list(enumerate(_generate_listed_locations(rng))),
        "keyword_list": list(enumerate(WATCHED)),
        "stored_counters": _generate_counters(rng),
        "fleet_log": log_rows + _generate_outage(len(log_rows)),
    }


def _generate_url(rng: random.Random) -> str | None:
    goods_id = rng.choice(GOODS + GOODS[:1] * 4)
    search_url = f"/search?keyword={rng.choice(KEYWORDS + KEYWORDS[:1] * 25)}"
    common_urls = [search_url, f"/item/{goods_id}.html", f"/pay/{goods_id}"]
    return rng.choice(
        [
            *common_urls,
            *common_urls,
            f"/store/{rng.randrange(4)}",
            rng.choice(EDGE_CASE_URLS),
        ]
    )


def _events(rng: random.Random) -> list[tuple]:
    rows = []
    for index, user in enumerate(USERS):
        elapsed_seconds, is_hot_key = 0.0, index == 0
        ips = [IPS[0], *IPS[2 * index : 2 * index + 2 + index % 2]]
        for _ in range(600 if is_hot_key else rng.randrange(5, 120)):
            elapsed_seconds += rng.choice(
                EVENT_GAPS + EVENT_GAPS[:6] * (25 if is_hot_key else 1)
            )
            url, ip = _generate_url(rng), rng.choice(ips)
            num_copies = rng.choice([1] * 20 + [2, 3, 6])
            rows += [
                make_event(user, elapsed_seconds, url, ip, rng.choice(DELAYS))
                for _ in range(num_copies)
            ]
        for invalid_time in rng.sample(
            [None, None, datetime(1970, 1, 1), at(25 * 86400)], 2
        ):
            rows.append(
                (
                    user,
                    rng.choice(ips),
                    invalid_time,
                    _generate_url(rng),
                    at(elapsed_seconds),
                )
            )
    return rows


def _generate_lines(rng: random.Random) -> list[str]:
    times = ["", "2024-02-30 10:00:00", "2024-03-10T02:30:00", "2024-03-10 24:00:00"]
    times += ["2024-3-9 1:2:3"]
    times += ["2024-03-10 02:30:00 ", "0000-01-01 00:00:00", "2024-03-10 23:59:60"]
    times += [f"2024-03-10 02:30:{second:02d}" for second in range(12)]
    lines = ["", " ", "\t\t\t", "\t\t\t    ", "free text", '"1\t2"\t3\t/pay/7']
    for _ in range(600):
        fields = [
            rng.choice(USERS),
            rng.choice(IPS),
            rng.choice(times),
            _generate_url(rng),
            "extra",
            "",
        ]
        lines.append(
            "\t".join(f or "" for f in fields[: rng.choice([4] * 12 + [2, 3, 5, 6])])
        )
    return lines


def _generate_outage(first_id: int) -> list[tuple]:
    """Generate ten minutes of logs in which one of two hosts is down until the last line."""
    lines = [f"2\t{IPS[0]}\t2024-03-10 03:0{n // 10}:00\t/store/1" for n in range(100)]
    return [
        (first_id + n, f"web-{n // 99}", "5.log", line) for n, line in enumerate(lines)
    ]


def _generate_messages(rng: random.Random, lines: list[str]) -> list[tuple]:
    suffixes = [b""] * 20 + [b"\xff", b"\xe9\x9b", b"\xed\xa0\x80", b"\xf0\x90\x80x"]
    values = [None] + [line.encode() + rng.choice(suffixes) for line in lines]
    offsets, rows = {}, []
    for value in values:
        topic = rng.choice(
            ["shop_web", "shop_web", "shop_app", "shop_test", "shop_web2"]
        )
        topic_partition = topic, len(rows) % 2
        offsets[topic_partition] = offsets.get(
            topic_partition, 2**32 - 9
        ) + rng.choice([1] * 9 + [2, 50_000])
        key = rng.choice([None, b"k"])
        rows.append(
            (
                *topic_partition,
                offsets[topic_partition],
                key,
                value,
                at(rng.choice(EVENT_GAPS)),
            )
        )
    return rows


def _generate_actions(rng: random.Random) -> list[tuple]:
    action_types = ["search", "item", "store", "pay", "pay", "PAY", "other", None]
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500)
    times = [at(0.999), at(4.5 * 3600), at(7.75 * 3600), before_epoch, None]
    arguments = ["7", "雨伞", "", " padded ", '"x"', "a\tb", "a\nb", "a\rb", None]
    choices = USERS + ["a\tb"], IPS + ["a\n"], times, action_types, arguments
    return [(n, *map(rng.choice, choices)) for n in range(300)]


def _generate_writes(rng: random.Random, keys: list, values: list) -> list[tuple]:
    """Generate key-value writes whose IDs, timestamps and row order are uncorrelated."""
    times = [-72 * 3600, 0, 1, 1800, 86400, 72 * 3600, 6 * 86400]
    ids = rng.sample(range(-50, 10**12), 120)
    return [
        (n, rng.choice(keys), rng.choice(values), at(rng.choice(times))) for n in ids
    ]


def _generate_location_responses() -> list[str | None]:
    valid = [
        make_location_response("深圳市"),
        make_location_response("深圳县", "114.13", "22.63"),
    ]
    valid += [make_location_response("东莞市", "114.26", "22.51")]
    valid += [
        make_location_response("北京市", "116.40", "39.90"),
        make_location_response("港𠀀", "-180", "85.05112878"),
    ]
    valid += [
        make_location_response("Porto", "180.0", "-0.01"),
        make_location_response("阿里地区", "", ""),
    ]
    edge_cases = [
        make_location_response("市"),
        make_location_response(None),
        make_location_response("北京市", "NaN"),
        make_location_response("北京市", "39.9", "116.4"),
    ]
    malformed = [
        None,
        "",
        "<html>",
        "[]",
        '{"status": 1}',
        valid[0][:-9],
        valid[0] + " x",
    ]
    return valid * 4 + edge_cases + malformed + [valid[0].replace('"', "'")]


def _generate_listed_locations(rng: random.Random) -> list[str]:
    suffixes = ["\t深圳", "\t深圳", "\t北京\textra", "\t北京 ", '\t"东莞', "\t", ""]
    return [(rng.choice(IPS) or "") + rng.choice(suffixes) for _ in range(60)]


def _generate_counters(rng: random.Random) -> list[tuple]:
    points = [
        ("114.1", "22.6"),
        ("-3", "+4.50"),
        (None, None),
        ("181", "0"),
        ("NaN", "1"),
    ]
    cities = ["深圳", "北京", "东莞", "港", "张家口", "Porto", "𠀀", "￥"]
    rows = [
        ("city", city, rng.choice(PRICES[:9]), *rng.choice(points)) for city in cities
    ]
    rows += [
        ("keyword", keyword, rng.choice(PRICES), None, None) for keyword in KEYWORDS[3:]
    ]
    return rows + [("sex", "女", "41", None, None), ("amount", "", "-5", None, None)]

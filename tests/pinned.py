"""A small synthetic shop dataset with manually calculated expected feeds."""

from pathlib import Path

from tests.made_up import make_location_response, at, write_tables

# Each log line covers one business rule.
LINES = [
    "1\t192.0.2.1\t2024-01-01 10:00:01\t/pay/7",
    "1\t192.0.2.1\t2024-01-01 10:00:01\t/pay/7",
    "2\t192.0.2.2\t2024-01-01 10:00:03\t/payment/8",
    "2\t192.0.2.3\t2024-01-01 10:00:04\t/pay/007",
    "3\t192.0.2.3\t2024-01-01 10:00:05\t/pay/9",
    "1\t192.0.2.4\t2024-01-01 10:00:06\t/search?keyword=雨伞",
    "2\t192.0.2.4\t2024-01-01 10:00:07\t/search?keyword=雨伞",
    "1\t192.0.2.5\t2024-01-01 10:00:08\t/search?keyword=a&page=2",
    "9\t192.0.2.6\t2024-01-01 10:00:09\t/season",
    "2\t192.0.2.9\tbad-time\t/search?keyword=",
    "1\t192.0.2.3\t2024-01-01 10:00:11\t/item/7.html\textra",
    "2\t192.0.2.4\t2024-01-01 10:00:12\t/Pay/7",
    "1\t192.0.2.1\t2024-01-01 10:00:13\t/a",
    "1\t192.0.2.1\t2024-01-01 10:00:14",
]
PLACES = [
    ("深圳市", "114.05", "22.55"),
    ("深圳市", "114.10", "22.60"),
    ("北京市", "116.40", "39.90"),
    ("张家口市", "114.88", "40.82"),
    ("", "", ""),
    ("阿里地区", "", ""),
]
EXPECTED_FEEDS = {
    "citysort": [
        {"value": "3", "content": "深圳"},
        {"value": "3", "content": "张家口"},
        {"value": "3", "content": "北京"},
        {"value": "1", "content": "阿里地"},
    ],
    "cityloca": [
        {"lat": 22.6, "lng": 114.1, "value": 1, "type": 1},
        {"lat": 40.82, "lng": 114.88, "value": 1, "type": 1},
        {"lat": 39.9, "lng": 116.4, "value": 1, "type": 1},
    ],
    "transactionamount": [{"name": "", "value": 450}],
    "sexratio": [{"x": "男", "y": 5}, {"x": "女", "y": 6}],
    "searchhot": [
        {"x": "雨伞", "y": "2"},
        {"x": "2", "y": "1"},
        {"x": "/season", "y": "1"},
        {"x": "", "y": "1"},
    ],
}
EMPTY_FEEDS = {
    "citysort": [],
    "cityloca": [],
    "transactionamount": [{"name": "", "value": 0}],
    "sexratio": [{"x": "男", "y": 0}, {"x": "女", "y": 0}],
    "searchhot": [],
}


def write_sample_shop(data_dir: Path, lines: list[str]) -> str:
    return write_tables(
        data_dir,
        access_log=[(n, "web-1", "a.log", line) for n, line in enumerate(lines)],
        goods_prices=[
            (1, "7", "100", at(0)),
            (2, "8", "250", at(0)),
            (3, "9", "abc", at(0)),
        ],
        user_profiles=[
            (1, "1", "男", at(0)),
            (2, "2", "女", at(0)),
            (3, "3", "未知", at(0)),
        ],
        location_docs=[
            (n, f"192.0.2.{n}", make_location_response(*p), at(0))
            for n, p in enumerate(PLACES, 1)
        ],
    )

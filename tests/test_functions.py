"""Tests for column expressions on edge-case inputs."""

import random
import re
import unicodedata
from collections import Counter
from datetime import datetime
from urllib.parse import unquote

import pytest

from shoptrail.functions import geo, numbers, text, times, urls
from shoptrail.plans.search.wording import count_normalized_keywords
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import make_event, make_df

CASES = {
    numbers.parse_integer: {
        "+12": 12,
        "-012": -12,
        "0" * 30 + "7": 7,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        **dict.fromkeys([" 12", "12\n", "1.0", "1e2", "１２", "+", "", None]),
    },
    numbers.parse_decimal: {
        "-1.50": -1.5,
        ".5": 0.5,
        "1e2": 100.0,
        **dict.fromkeys(["NaN", "Infinity", "1.5d", " 1", "0x10", ".", "", None]),
    },
    times.parse_log_time: {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        **dict.fromkeys(
            ["2023-02-29 00:00:00", "2024-03-10 02:30", "2024-03-10 23:59:60", None]
        ),
    },
    geo.short_city_name: {
        "深圳市": "深圳",
        "阿里地区": "阿里地",
        "港𠀀": "港",
        **dict.fromkeys(["市", ""]),
    },
    urls.searched_keyword: {
        "/search?keyword=a&page=2": "2",
        "/search?keyword=": "",
        "/season": "/season",
        "/Search?keyword=a": None,
    },
    urls.paid_goods_id: {
        "/payment/8": "8",
        "/pay/7/": "",
        "/pay": "pay",
        "/Pay/7": None,
    },
    urls.viewed_goods_id: {
        "/item/007.html": "007",
        "/item/7.html\n": None,
        "/item/.html": None,
    },
    text.lower_ascii: {"LED灯": "led灯", "ÉＡ": "ÉＡ"},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_expression(spark, function):
    df = make_df(spark, "value string", [(value,) for value in CASES[function]])
    assert dict(collect_rows(df.select("value", function("value")))) == CASES[function]


def test_invalid_utf8_replacement_matches_python(spark):
    rng = random.Random(1)
    pool = b"A\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe7\xed\xf0\xf4\xf5\xff"
    values = {bytes(rng.choices(pool, k=rng.randint(0, 5))) for _ in range(3000)}
    df = make_df(spark, "value binary", [(value,) for value in values])
    decoded = dict(collect_rows(df.select("value", text.decode_utf8("value"))))
    assert decoded == {value: value.decode(errors="replace") for value in values}


def meaning_of(raw: str) -> str:
    value = raw.replace("+", " ")
    if not re.search("%(?![0-9A-Fa-f]{2})", value):
        try:
            value = unquote(value, errors="strict")
        except UnicodeDecodeError:
            pass
    return " ".join(unicodedata.normalize("NFKC", value).lower().split())


def test_keywords_are_grouped_by_normalized_form(spark):
    rng = random.Random(2)
    fragments = [
        "LED",
        "ＬＥＤ",
        "led",
        "+",
        " ",
        "　",
        " ",
        "%20",
        "%2B",
        "%2541",
        "%",
        "%4",
    ]
    fragments += [
        "%E7%81%AF",
        "%e7%81",
        "灯",
        "é",
        "É",
        "İ",
        "ΟΔΟΣ",
        "%EF%BF%BD",
        "%-0",
        "&p=2",
    ]
    raw_keywords = [
        "".join(rng.choices(fragments, k=rng.randint(0, 3))) for _ in range(3000)
    ]
    rows = [make_event(None, 0, f"/search?keyword={raw}") for raw in raw_keywords] + [
        make_event("1", 0, "/season")
    ]
    values = [raw.partition("&")[0] for raw in raw_keywords]
    searches = Counter(map(meaning_of, values))
    spellings = Counter(map(meaning_of, set(values)))
    expected = [(word, searches[word], spellings[word]) for word in searches if word]
    assert_same_rows(
        count_normalized_keywords(make_df(spark, "access_events", rows)), expected
    )

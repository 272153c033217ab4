"""Tests that malformed log lines, generated from intact ones, are restored exactly."""

from shoptrail.plans.logs.parsing import parse_lines
from shoptrail.plans.logs.repair import (
    build_repaired_log,
    repair_lines,
    repair_log_lines,
)
from tests.compare import assert_same_rows
from tests.made_up import make_df, write_tables

PAYMENT_LINE = "11\t192.0.2.1\t2024-03-10 10:00:00\t/pay/7"
SEARCH_LINE = "11\t192.0.2.2\t2024-03-10 10:00:01\t/search?keyword=big 雨伞"
GUEST_LINE = "\t::1\t2024-03-10 10:00:02\t/item/7.html"
UNKNOWN_USER_LINE = "5\t192.0.2.9\t2024-03-10 10:00:03\t/store/1"
RARE_USER_LINE = "1\t192.0.2.2\t2024-03-10 10:00:04\t/store/1"
PADDED_USER_LINE = PAYMENT_LINE.replace("11", "11 ")

EXPECTED_REPAIRS = {
    SEARCH_LINE.replace("\t", " "): [SEARCH_LINE],
    f"\t{PAYMENT_LINE}": [PAYMENT_LINE],
    f"\t{GUEST_LINE}": [GUEST_LINE],
    PAYMENT_LINE.replace("/pay", " /pay"): [PAYMENT_LINE],
    PAYMENT_LINE + SEARCH_LINE: [PAYMENT_LINE, SEARCH_LINE],
    SEARCH_LINE + GUEST_LINE: [SEARCH_LINE, GUEST_LINE],
    PAYMENT_LINE + UNKNOWN_USER_LINE: [],
    PADDED_USER_LINE: [],
    f"\t{PADDED_USER_LINE}": [PADDED_USER_LINE],
    f"{PAYMENT_LINE}\tShopApp/7.2": [],
    PAYMENT_LINE[:20]: [],
    "": [],
}


def test_repairs_malformed_lines_and_skips_others(spark):
    lines = [
        *EXPECTED_REPAIRS,
        PAYMENT_LINE,
        SEARCH_LINE,
        SEARCH_LINE,
        RARE_USER_LINE,
        GUEST_LINE,
    ]
    repaired_df = repair_lines(
        make_df(spark, "line_id bigint, line string", enumerate(lines))
    )
    expected = [
        (line_id, part, line, "glued" if len(parts) == 2 else "misaligned")
        for line_id, parts in enumerate(EXPECTED_REPAIRS.values())
        for part, line in enumerate(parts, 1)
    ]
    assert_same_rows(repaired_df.drop("replaces_counted"), expected)


def test_each_request_counts_once_after_repair(spark):
    original_lines = [
        PAYMENT_LINE,
        SEARCH_LINE,
        SEARCH_LINE,
        GUEST_LINE,
        RARE_USER_LINE,
        PADDED_USER_LINE,
    ]
    logged_lines = [
        PAYMENT_LINE + SEARCH_LINE,
        SEARCH_LINE,
        f"\t{GUEST_LINE}",
        RARE_USER_LINE.replace("\t", " "),
        PADDED_USER_LINE,
    ]
    lines_df = make_df(spark, "line_id bigint, line string", enumerate(logged_lines))
    assert_same_rows(build_repaired_log(lines_df).select("line"), zip(original_lines))
    uncounted_df = repair_lines(lines_df).filter("NOT replaces_counted").select("line")
    assert_same_rows(uncounted_df, [(SEARCH_LINE,), (RARE_USER_LINE,)])
    assert parse_lines(lines_df.select("line").union(uncounted_df)).count() == len(
        original_lines
    )


def test_splits_any_number_of_concatenated_lines(spark):
    line_groups = [
        [PAYMENT_LINE, SEARCH_LINE, GUEST_LINE],
        [GUEST_LINE, PAYMENT_LINE, PAYMENT_LINE, f"{SEARCH_LINE}\tShopApp/7.2"],
        [PAYMENT_LINE, SEARCH_LINE] * 50,
    ]
    logged_lines = [
        *map("".join, line_groups),
        PAYMENT_LINE,
        SEARCH_LINE,
        SEARCH_LINE,
        RARE_USER_LINE,
        GUEST_LINE,
    ]
    expected = [
        (line_id, part, line, "glued", part == 1)
        for line_id, parts in enumerate(line_groups)
        for part, line in enumerate(parts, 1)
    ]
    lines_df = make_df(spark, "line_id bigint, line string", enumerate(logged_lines))
    assert_same_rows(repair_lines(lines_df), expected)


def test_splits_lines_with_unseen_guests_and_nonstandard_user_ids_or_ips(spark):
    nonstandard_lines = [
        PADDED_USER_LINE,
        PAYMENT_LINE.replace("11", "-"),
        PAYMENT_LINE.replace("192.0.2.1", "unknown"),
    ]
    parts = [SEARCH_LINE, GUEST_LINE, *nonstandard_lines]
    lines_df = make_df(
        spark,
        "line_id bigint, line string",
        enumerate(["".join(parts), *nonstandard_lines]),
    )
    assert_same_rows(repair_lines(lines_df).select("part", "line"), enumerate(parts, 1))


def test_unresolved_line_boundary_does_not_block_other_splits(spark):
    logged_lines = [PAYMENT_LINE + UNKNOWN_USER_LINE + SEARCH_LINE, SEARCH_LINE]
    repaired_df = repair_lines(
        make_df(spark, "line_id bigint, line string", enumerate(logged_lines))
    )
    expected = [
        (0, 1, PAYMENT_LINE + UNKNOWN_USER_LINE, "still_glued", True),
        (0, 2, SEARCH_LINE, "glued", False),
    ]
    assert_same_rows(repaired_df, expected)


def test_repairs_both_logs_when_line_ids_collide(spark, tmp_path):
    parts_by_log = {
        "access_log": [PAYMENT_LINE, SEARCH_LINE],
        "fleet_log": [SEARCH_LINE, PAYMENT_LINE, SEARCH_LINE],
    }
    logs = {
        log: [(1, "host", "a.log", "".join(parts)), (2, "host", "a.log", parts[0])]
        for log, parts in parts_by_log.items()
    }
    repaired_df = repair_log_lines(spark, write_tables(tmp_path, **logs))
    expected = [
        (log, 1, *part)
        for log, parts in parts_by_log.items()
        for part in enumerate(parts, 1)
    ]
    assert_same_rows(repaired_df.select("log", "line_id", "part", "line"), expected)

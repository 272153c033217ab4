"""End-to-end CLI tests, from log files to feed output, plus argument validation."""

import json
import os
import time

import pytest

from shoptrail.cli import main
from shoptrail.sources import topics
from shoptrail.sources.tables import read_table, get_table_path
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import add_file, at, uncommit_last_batch
from tests.pinned import EMPTY_FEEDS, EXPECTED_FEEDS, LINES, write_sample_shop

pytestmark = pytest.mark.usefixtures("spark")


def write_log(path, lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), "utf-8")
    return str(path.parent)


def capture_feed_output(capsys, output, name):
    capsys.readouterr()
    main(["feed", name, "--output", output])
    return json.loads(capsys.readouterr().out)


def test_logs_shipped_from_two_hosts_produce_expected_feeds(
    spark, tmp_path, output, capsys
):
    broker_dir = str(tmp_path / "broker")
    shipper_dir = str(tmp_path / "shipper")
    log_dirs = [
        write_log(tmp_path / "web-1/a.log", LINES[:1]),
        write_log(tmp_path / "web-2/a.log", LINES[1:6]),
    ]
    ship_args = [
        "ship",
        *log_dirs,
        "--to",
        broker_dir,
        "--topic",
        "shop_web",
        "--output",
        shipper_dir,
        "--once",
    ]
    main(ship_args)
    write_log(tmp_path / "web-1/b.log", ["", *LINES[6:]])
    main(ship_args)
    shipped_df = topics.decode_records(read_table(spark, broker_dir, "log_messages"))
    assert_same_rows(shipped_df.select("line"), zip(["", *LINES]))

    path_args = [
        "--lookups",
        write_sample_shop(tmp_path / "tables", []),
        "--output",
        output,
    ]
    main(["dashboard", broker_dir, "shop_web,shop_app", *path_args, "--once"])
    assert {
        name: capture_feed_output(capsys, output, name) for name in EXPECTED_FEEDS
    } == EXPECTED_FEEDS


def test_multiple_shippers_deliver_exactly_once_including_old_files(spark, tmp_path):
    broker_dir = str(tmp_path / "broker")
    sent_rows = []

    def ship_log(host, name, days_old=0):
        sent_rows.append((f"{host} {name}",))
        log_dir = write_log(tmp_path / host / name, sent_rows[-1])
        os.utime(tmp_path / host / name, (time.time() - 86_400 * days_old,) * 2)
        destination_args = ["--to", broker_dir, "--topic", "shop_web"]
        main(
            ["ship", log_dir, *destination_args, "--output", f"{log_dir}.job", "--once"]
        )

    for host in ("web-1", "web-2", "web-3"):
        ship_log(host, "a.log")
    uncommit_last_batch(str(tmp_path / "web-2.job"))
    ship_log("web-2", "old.log", days_old=30)
    shipped_df = topics.decode_records(read_table(spark, broker_dir, "log_messages"))
    assert_same_rows(shipped_df.select("line"), sent_rows)


@pytest.mark.parametrize(
    ("start", "offsets"),
    [("earliest", [1, 2, 3]), ("latest", [3]), ('{"t": {"0": 2}}', [2, 3])],
)
def test_subscription_respects_starting_offsets_and_reads_old_files(
    spark, tmp_path, output, start, offsets
):
    def append_and_archive(*new_offsets, days_old=0):
        add_file(
            tmp_path,
            "log_messages",
            [("t", 0, n, None, b"x", at(0)) for n in new_offsets],
            days_old,
        )
        source = get_table_path(str(tmp_path), "log_messages")
        main(["archive", source, "t", "--start", start, "--output", output, "--once"])

    append_and_archive(1, 2)
    append_and_archive(3, days_old=30)
    assert_same_rows(
        spark.read.parquet(f"{output}/archive").select("msg_offset"), zip(offsets)
    )


def test_dashboard_resumes_from_end_of_record_backfill(tmp_path, output, capsys):
    values = enumerate(map(str.encode, LINES))
    records = [("shop_web", 0, n, None, value, at(1_000 * n)) for n, value in values]
    add_file(tmp_path, "log_messages", records)
    source = get_table_path(str(tmp_path), "log_messages")
    path_args = ["--lookups", write_sample_shop(tmp_path, []), "--output", output]
    main(["backfill", "--records", source, "--before", "2024-03-10", *path_args])
    main(["dashboard", source, "shop_web", *path_args, "--once"])
    assert {
        name: capture_feed_output(capsys, output, name) for name in EXPECTED_FEEDS
    } == EXPECTED_FEEDS


def test_ip_list_cities_are_ranked_but_excluded_from_map(tmp_path, output, capsys):
    data_dir = write_sample_shop(tmp_path, [])
    log_dir = write_log(tmp_path / "web-1/a.log", LINES)
    add_file(data_dir, "ip_list", [(1, "192.0.2.9\t上海"), (2, "192.0.2.1\t上海")])
    backfill_args = [
        "backfill",
        "--logs",
        log_dir,
        "--lookups",
        data_dir,
        "--output",
        output,
        "--cities",
    ]
    main([*backfill_args, "merged"])
    ip_list_entry = {"value": "1", "content": "上海"}
    assert capture_feed_output(capsys, output, "citysort") == [
        *EXPECTED_FEEDS["citysort"],
        ip_list_entry,
    ]
    assert capture_feed_output(capsys, output, "cityloca") == EXPECTED_FEEDS["cityloca"]
    main([*backfill_args, "list"])
    assert capture_feed_output(capsys, output, "citysort") == [
        {"value": "3", "content": "上海"}
    ]


def test_backfill_from_text_files_and_stored_lookups(tmp_path, output, capsys):
    data_dir = write_sample_shop(tmp_path / "tables", [])
    lookups_dir = str(tmp_path / "lookups")
    for query_name in ("load_goods_prices", "load_user_profiles", "load_ip_locations"):
        main(["run", query_name, data_dir, "--output", lookups_dir])
    log_dir = write_log(tmp_path / "web-1/a.log", LINES)
    main(
        [
            "backfill",
            "--logs",
            log_dir,
            "--stored-lookups",
            lookups_dir,
            "--output",
            output,
        ]
    )
    main(["publish", "--output", output])
    assert {
        name: capture_feed_output(capsys, output, name) for name in EXPECTED_FEEDS
    } == EXPECTED_FEEDS


def test_feeds_exist_before_the_first_request(tmp_path, output, capsys):
    data_dir = write_sample_shop(tmp_path / "tables", [])
    (tmp_path / "tables/access_events.parquet").mkdir()
    main(["follow", "totals", data_dir, "--output", output, "--once"])
    assert {
        name: capture_feed_output(capsys, output, name) for name in EXPECTED_FEEDS
    } == EMPTY_FEEDS


def test_run_saves_result_as_parquet(spark, tmp_path, output):
    main(
        [
            "run",
            "transaction_amount",
            write_sample_shop(tmp_path / "tables", LINES),
            "--save",
            output,
        ]
    )
    assert collect_rows(spark.read.parquet(output)) == [(450,)]


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert (
        "feed_city_ranking             The five most active cities"
        in capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "line",
    [
        "dashboard kafka://broker:9092 --lookups in --output out",
        "dashboard kafka://broker shop_web --lookups in --output out",
        "dashboard folder shop_web, --lookups in --output out",
        "dashboard folder shop_web --output out",
        "archive folder shop_web --output out --interval soon",
        "ship logs --to folder --topic a,b --output out",
        "archive folder shop_web --output out --start yesterday",
        "run no_such_query tables",
        "run top_cities tables --output out",
    ],
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit, match="2"):
        main(line.split())

"""CLI tests covering typical scheduler and operator usage."""

import pytest

from punctual.catalog import QUERIES
from punctual.cli import main
from punctual.plans.publish import product_table
from tests.compare import values
from tests.samples import HEADER


@pytest.fixture
def root(warehouse):
    return warehouse.folder.path


def test_runs_pipeline_stages_individually(warehouse, landing, root, capsys):
    landing.deliver("a.csv", "2018-06-01,AA,Q,R,10")
    assert [main([command, root]) for command in ("bronze", "demo", "silver")] == [
        0,
        0,
        0,
    ]
    assert main(["verify", root]) == 1
    assert "1 missing keys in monthly_carrier_performance" in capsys.readouterr().err
    for command in (
        "gold",
        "reload",
        "repair-logs",
        "repair-loads",
        "rebuild",
        "publish",
    ):
        assert main([command, root]) == 0
    assert main(["verify", root]) == 0
    assert QUERIES["changed_gold_keys"](warehouse.spark, root).isEmpty()
    assert values(product_table(warehouse).read(), "op_carrier") == ["AA"]


def test_announced_file_is_overdue_until_ingested(landing, root, capsys):
    landing.deliver("a.csv")
    landing.deliver("b.csv")
    assert main(["watch", root, "--once"]) == 0
    assert main(["bronze", root, "--target", "a.csv"]) == 0
    assert main(["monitor", root, "overdue"]) == 0
    report = capsys.readouterr().out
    assert "b.csv" in report and "a.csv" not in report


def test_sql_command_reads_upserted_corrections(spark, landing, root, tmp_path):
    header = f"{HEADER},OP_CARRIER_FL_NUM"
    delays_by_file = {"first.csv": {1: 10, 2: 20}, "fix.csv": {1: 11}}
    for file_name, delays in delays_by_file.items():
        lines = [
            f"2018-06-01,AA,Q,R,{delay},{flight_num}"
            for flight_num, delay in delays.items()
        ]
        landing.deliver(file_name, *lines, header=header)
        assert [
            main([command, root]) for command in ("bronze", "silver", "corrections")
        ] == [0] * 3
    output_path = str(tmp_path / "delays")
    assert (
        main(
            [
                "sql",
                root,
                "SELECT dep_delay FROM Current_Flights",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(output_path), "dep_delay") == [11, 20]


def test_rejected_file_does_not_block_other_files(warehouse, landing, root):
    for file_name, delay in {"a.csv": "abc", "b.csv": 1, "c.csv": 2}.items():
        landing.deliver(file_name, f"2018-06-01,AA,Q,R,{delay}")
    assert main(["run", root, "--strict", "--max-files", "1"]) == 1
    assert values(warehouse.silver.log(), "file_name") == ["b.csv"]
    assert main(["watch", root, "--once"]) == 0
    assert main(["consume", root, "--once", "--strict"]) == 0
    assert values(warehouse.gold.log(), "file_name") == ["b.csv", "c.csv"]


def test_nonexistent_root_is_usage_error(root):
    with pytest.raises(SystemExit, match="2"):
        main(["gold", root])


def test_data_errors_print_message_and_return_exit_code_one(landing, root, capsys):
    landing.deliver("a.csv", "2018-06-01,AA,Q,R,abc")
    assert main(["run", root, "--target", "absent.csv"]) == 1
    assert main(["run", root, "--strict"]) == 1
    stderr = capsys.readouterr().err
    assert "no file 'absent.csv'" in stderr and "unreadable values" in stderr


@pytest.mark.parametrize("parameter", ["day=1", "year=last", "folder=elsewhere"])
def test_invalid_query_parameter_is_usage_error(root, parameter):
    with pytest.raises(SystemExit, match="2"):
        main(["query", root, "worst_carriers_of_month", parameter])


def test_lists_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in lines] == list(QUERIES)

"""End-to-end CLI tests covering CSV ingestion, exports, updates and reports."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import collect_sorted_rows, write_extracts
from tillhouse import cli
from tillhouse.tables import AGG_SALES_MONTHLY, ARTICLE_COLUMNS

FILES = {
    "articles": ",".join(ARTICLE_COLUMNS) + "\n0000000001" + "," * 24 + "\n",
    "customers": "customer_id,FN,Active,club_member_status,fashion_news_frequency,age,postal_code\nc,1.0,,,,30,\n",
    "transactions": "t_dat,customer_id,article_id,price,sales_channel_id\n"
    + "".join(f"2023-0{month}-15,c,1,0.0125,2\n" for month in (1, 2, 2, 3)),
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that sets each named option to `tmp_path / name` and returns the captured stdout."""
    for name, text in FILES.items():
        (tmp_path / name).write_text(text)

    def run_command(command: str, *path_options: str) -> str:
        cli.main(
            [
                *command.split(),
                *(f"--{name}={tmp_path / name}" for name in path_options),
            ],
            spark,
        )
        return capsys.readouterr().out

    return run_command


def test_refresh_update_and_report_end_to_end(spark, tmp_path, run):
    assert "2023-02" in run("refresh", *FILES, "warehouse", "exports")
    february = ("2023-02", 2, 2, 1, 1, Decimal("25.00"), Decimal("12.5"))
    exported = pq.read_table(
        tmp_path / "exports" / "agg_sales_monthly.parquet"
    ).to_pylist()
    assert exported == [dict(zip(AGG_SALES_MONTHLY.columns, february))]

    april_transaction = (
        1,
        "f",
        datetime(2023, 4, 2),
        "2023-04-01",
        "c",
        "1",
        "0.5",
        "1",
    )
    customer_update = {"src_ord": 1, "customer_id": "c", "age": "31"}
    write_extracts(
        tmp_path / "landing",
        transaction_feed=[april_transaction],
        customer_updates=[customer_update],
    )
    assert (
        run("update transaction_feed", "warehouse", "landing").count("balanced|2") == 3
    )
    assert "updated|1" in run("update customer_updates", "warehouse", "landing")

    run(f"report top_n_preview --folder={tmp_path}/warehouse", "output")
    march = ("2023-03", 2, 1, 1, 1, Decimal("12.50"), Decimal("12.5"))
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/output")) == [
        (1, *february),
        (2, *march),
    ]


def test_help_lists_all_reports(capsys):
    with pytest.raises(SystemExit):
        cli.main(["report", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}\n" in help_text for name in cli.REPORTS)

"""Tests for the CLI commands that build, validate and query a warehouse."""

import pytest

from martwright.cli import main
from tests.support.compare import collect_sorted_rows
from tests.support.extracts import csv_text, make_sale

PETS_AND_SPENDING_SQL = """
    SELECT first_name || ' ' || last_name AS owner, type_name, sum(sale_total_price) AS spent
    FROM fact_sales
    JOIN dim_customer USING (customer_id)
    JOIN dim_pet USING (customer_id)
    JOIN dim_pet_type USING (type_id)
    GROUP BY ALL
"""


def test_builds_and_queries_warehouse_from_csv(spark, tmp_path, out, capsys):
    csv_path = tmp_path / "sales (1).csv"
    report_path = str(tmp_path / "saved")
    csv_path.write_text(csv_text([make_sale(), make_sale()]))
    assert main(["build", out, str(csv_path)]) == 0
    assert main(["check", out]) == 0

    assert main(["sql", out, PETS_AND_SPENDING_SQL]) == 0
    assert "|Ann Lee|      cat|20.00|" in capsys.readouterr().out
    assert main(["run", "sales_by_quarter", out, "--save", report_path]) == 0
    assert collect_sorted_rows(spark.read.parquet(report_path)) == [(2024, 1, 2, 20)]

    assert main(["run", "build_star_product", out, "--out", out]) == 0
    assert main(["sql", out, "SELECT supplier_name AS firm FROM star_product"]) == 0
    assert "|Feed Mills|" in capsys.readouterr().out


def test_failed_check_returns_nonzero_exit_code(spark, odd):
    assert main(["check", odd]) == 1


def test_report_job_rejects_out_option(spark, odd, out):
    with pytest.raises(SystemExit, match="writes no tables"):
        main(["run", "sales_by_quarter", odd, "--out", out])


def test_jobs_command_lists_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert "build_warehouse  " in capsys.readouterr().out

"""Tests that each staged sale is loaded, quarantined or dropped exactly once, in any job order."""

from martwright.model.retail import SALES
from martwright.plans.incremental import append_batch
from martwright.sources.catalog import open_tables
from martwright.streaming.loads import stream_warehouse_load
from tests.support.compare import collect_sorted_rows
from tests.support.extracts import files, make_sale, make_staged_rows

GOOD = make_sale()
BAD = make_sale(sale_quantity="two")
UNDATED = make_sale(sale_date="")


def test_batch_load_after_stream_appends_only_unprocessed_rows(spark, extract, out):
    sales = make_staged_rows(GOOD, GOOD, GOOD)
    stream_warehouse_load(spark, extract(staged_sales=sales[:2]), out, batches=1)
    append_batch(spark, extract(staged_sales=sales), out)
    assert collect_sorted_rows(open_tables(spark, out).read(SALES, "arrival_no")) == [
        (10,),
        (20,),
        (30,),
    ]

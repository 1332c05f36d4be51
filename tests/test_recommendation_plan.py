"""Tests that recommendations never collect per-customer data into a single process."""

import re

from martwright.learning.recommendations import recommend_products
from tests.support.plans import explain_plan


def test_recommendation_plan_has_no_broadcasts(spark, odd):
    recommendations = recommend_products(spark, odd)
    assert recommendations.collect()
    assert not re.search(r"Broadcast\w+", explain_plan(recommendations, "simple"))

"""Paged fetch: request table, fetch on executors, one landed file per page.

Page contents are made up for the test; URLs point at local files (no network).
"""

from __future__ import annotations

import os
import tempfile
from shelfwise.plans.fetch import  page_requests


def test_page_requests(spark):
    urls = [r.url for r in page_requests(spark, "https://feed.example/products", 95, 30).collect()]
    assert urls == [f"https://feed.example/products?limit=30&skip={s}" for s in (0, 30, 60, 90)]

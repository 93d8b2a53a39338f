"""Revised report figures against two whole reports, each worked out in SQL."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cropwater import jobs


def test_nothing_is_revised_after_the_last_delivery(spark, small):
    assert jobs.report_revisions(spark, small, "2100-01-01T00:00:00Z").count() == 0

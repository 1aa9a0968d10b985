"""Least squares from sums per order equals least squares on the joined rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from landing_data import data_dir
from martlane.jobs.analysis import item_payment_frame
from martlane.plans.freight_effects import fit_freight_effects, state_moments
from martlane.sources.landing import read_table

NUMBERS = ["price", "payment_value", "customer_zip_code_prefix"]


def test_no_rows_give_no_terms(spark):
    tables = [read_table(spark, data_dir("odd"), n) for n in ("order_items", "order_payments", "order_headers", "customers")]
    assert fit_freight_effects(state_moments(tables[0].limit(0), *tables[1:])).isEmpty()

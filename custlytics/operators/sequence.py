"""Purchase-sequence features that stay balanced when one customer is huge.

A window partitioned by customer puts each customer in one task. Here rows
are range-partitioned on (customer, time, id), so a customer with a large
share of purchases spans many partitions, and each task walks its rows in
order with numpy:

1. a first pass reports, per partition, the first and last customer and the
   last customer's local running state (row count, sums and counts of the
   eco flag and score, the last 29 amounts and the last timestamp);
2. the Spark driver chains those per-partition rows (one per partition) into
   the state carried into each partition's first customer;
3. a second pass computes every feature, starting each partition from its
   carried state, so results equal the sequential definition exactly.

Memory per task is one Arrow batch plus a 29-row tail.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLL = 30
SLOPE = 5
TAIL = max(ROLL, SLOPE) - 1
ORDER = ["customer_id", "purchase_date", "purchase_id"]
SLICE = "__slice"

SUMMARY_SCHEMA = ("pid int, first_customer long, last_customer long, n long, eco_sum double, eco_cnt long, "
                  "score_sum double, score_cnt long, last_ts double, tail array<double>")
OUTPUT_FIELDS = ("days_since_last_purchase int, purchase_frequency int, eco_product_ratio double, "
                 "sustainability_engagement double")
WINDOW_FIELDS = "avg_purchase_amount_30d double, purchase_trend double"


def _empty_state():
    return {"customer": None, "n": 0, "eco_sum": 0.0, "eco_cnt": 0, "score_sum": 0.0, "score_cnt": 0,
            "last_ts": None, "tail": []}


def _window_sums(values: np.ndarray, starts: np.ndarray, w: int) -> np.ndarray:
    """Sum of ``values`` over the last ``w`` rows of each row's group (group starts given per row).

    Each row's own terms are added, so neither a long history nor another
    customer's infinite amount can spoil a window.
    """
    total = np.zeros(len(values))
    idx = np.arange(len(values))
    for back in range(min(w, len(values))):
        inside = idx[back:] - back >= starts[back:]
        total[back:] += np.where(inside, values[:len(values) - back], 0.0)
    return total


def _window_slope(y: np.ndarray, ok: np.ndarray, starts: np.ndarray, w: int) -> np.ndarray:
    """Least-squares slope over the last ``w`` rows of each row's group; rows without a value are left out.

    Positions count back from the current row, so they stay small however long the history is.
    """
    n, sx, sy, sxx, sxy = (np.zeros(len(y)) for _ in range(5))
    idx = np.arange(len(y))
    for back in range(min(w, len(y))):
        use = (idx[back:] - back >= starts[back:]) & ok[:len(y) - back]
        value = np.where(use, y[:len(y) - back], 0.0)
        for total, term in ((n, use), (sx, -back * use), (sy, value), (sxx, back * back * use), (sxy, -back * value)):
            total[back:] += term
    den = n * sxx - sx * sx
    return np.where((n >= 2) & (den != 0), (n * sxy - sx * sy) / np.where(den != 0, den, 1), np.nan)


def _process(pdf: pd.DataFrame, state: dict, windows: bool = True) -> tuple[pd.DataFrame, dict]:
    """Features for one sorted batch, continuing ``state`` for the batch's first customer.

    The mean and slope over the last rows are left out without ``windows``; the state does not need them.
    """
    cust = pdf["customer_id"].to_numpy()
    n_rows = len(cust)
    carry = state if state["customer"] is not None and n_rows and cust[0] == state["customer"] else _empty_state()
    halo = np.array(carry["tail"], dtype="float64")
    h = len(halo)
    # Extended arrays: the carried tail rows first (same customer as row 0), then the batch.
    ext_cust = np.concatenate([np.full(h, cust[0] if n_rows else 0), cust]) if h else cust
    amount = np.concatenate([halo, pdf["purchase_amount"].to_numpy(dtype="float64", na_value=np.nan)])
    new_group = np.ones(len(ext_cust), dtype=bool)
    new_group[1:] = ext_cust[1:] != ext_cust[:-1]
    group_start = np.maximum.accumulate(np.where(new_group, np.arange(len(ext_cust)), 0))
    idx = np.arange(len(ext_cust))
    pos_in_group = idx - group_start
    in_first = group_start == 0
    # Global 1-based position: the first group continues after the carried rows.
    position = pos_in_group + 1 + np.where(in_first, carry["n"] - h, 0)

    if windows:
        ok = ~np.isnan(amount)
        y = np.where(ok, amount, 0.0)
        okf = ok.astype("float64")
        roll_n = _window_sums(okf, group_start, ROLL)
        roll_s = _window_sums(y, group_start, ROLL)
        with np.errstate(invalid="ignore", divide="ignore"):
            roll = np.where(roll_n > 0, roll_s / np.where(roll_n > 0, roll_n, 1), np.nan)
            slope = _window_slope(y, ok, group_start, SLOPE)

    # Batch rows only from here on.
    b = slice(h, None)
    bstart = group_start[b] - h
    first_b = in_first[b]
    eco = pdf["is_eco_product"].to_numpy(dtype="float64", na_value=np.nan)
    score = pdf["sustainability_score"].to_numpy(dtype="float64", na_value=np.nan)
    eco_ok, score_ok = ~np.isnan(eco), ~np.isnan(score)

    def running(values, okmask, base_sum, base_cnt):
        by_customer = pd.DataFrame({"sum": np.where(okmask, values, 0.0), "count": okmask.astype("int64")}).groupby(bstart)
        s = by_customer["sum"].cumsum().to_numpy() + np.where(first_b, base_sum, 0.0)
        c = by_customer["count"].cumsum().to_numpy() + np.where(first_b, base_cnt, 0)
        return s, c

    eco_s, eco_c = running(eco, eco_ok, carry["eco_sum"], carry["eco_cnt"])
    sc_s, sc_c = running(score, score_ok, carry["score_sum"], carry["score_cnt"])
    with np.errstate(invalid="ignore", divide="ignore"):
        eco_mean = np.where(eco_c > 0, eco_s / np.where(eco_c > 0, eco_c, 1), np.nan)
        sc_mean = np.where(sc_c > 0, sc_s / np.where(sc_c > 0, sc_c, 1), np.nan)

    # Times as epoch microseconds (NaN when missing), independent of any time zone.
    raw = pdf["purchase_date"].to_numpy(dtype="datetime64[us]")
    ts = np.where(np.isnat(raw), np.nan, raw.astype("int64").astype("float64"))
    prev = np.full(n_rows, np.nan)
    if n_rows:
        prev[1:] = ts[:-1]
    prev = np.where(np.arange(n_rows) == bstart, np.nan, prev)
    if n_rows and carry["last_ts"] is not None:
        prev[0] = carry["last_ts"]
    days = np.floor((ts - prev) / 86_400_000_000.0)

    out = pdf.copy()
    out["days_since_last_purchase"] = pd.array(np.where(np.isnan(days), None, days), dtype="Int32") \
        if n_rows else pd.array([], dtype="Int32")
    out["purchase_frequency"] = position[b].astype("int32")
    out["eco_product_ratio"] = eco_mean
    out["sustainability_engagement"] = sc_mean
    if windows:
        out["avg_purchase_amount_30d"] = roll[b]
        out["purchase_trend"] = slope[b]

    # State after the batch: the last customer's running totals and tail.
    if n_rows:
        last = n_rows - 1
        ext_last = h + last
        ext_lg = group_start[ext_last]
        state = {"customer": cust[last], "n": int(position[ext_last]), "eco_sum": float(eco_s[last]),
                 "eco_cnt": int(eco_c[last]), "score_sum": float(sc_s[last]), "score_cnt": int(sc_c[last]),
                 "last_ts": None if np.isnan(ts[last]) else float(ts[last]),
                 "tail": amount[max(ext_lg, ext_last - TAIL + 1):ext_last + 1].tolist()}
    return out, state


def _summaries():
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = _empty_state()
        pid = first = None
        for pdf in batches:
            if not len(pdf):
                continue
            pid = int(pdf[SLICE].iloc[0])
            if first is None:
                first = pdf["customer_id"].iloc[0]
            _, state = _process(pdf, state, windows=False)
        if first is None:
            return
        yield pd.DataFrame([{
            "pid": pid, "first_customer": first, "last_customer": state["customer"], "n": state["n"],
            "eco_sum": state["eco_sum"], "eco_cnt": state["eco_cnt"], "score_sum": state["score_sum"],
            "score_cnt": state["score_cnt"], "last_ts": state["last_ts"], "tail": state["tail"]}])
    return run


def _chain(rows) -> dict[int, dict]:
    """State carried into each partition's first customer, from the partitions before it."""
    carried: dict[int, dict] = {}
    acc = None
    for r in sorted(rows, key=lambda r: r["pid"]):
        c_in = acc if acc is not None and acc["customer"] == r["first_customer"] else None
        if c_in is not None:
            carried[r["pid"]] = c_in
        local = {"customer": r["last_customer"], "n": r["n"], "eco_sum": r["eco_sum"], "eco_cnt": r["eco_cnt"],
                 "score_sum": r["score_sum"], "score_cnt": r["score_cnt"], "last_ts": r["last_ts"],
                 "tail": list(r["tail"])}
        if c_in is not None and r["first_customer"] == r["last_customer"]:
            tail = (c_in["tail"] + local["tail"])[-TAIL:]
            acc = {"customer": local["customer"], "n": c_in["n"] + local["n"],
                   "eco_sum": c_in["eco_sum"] + local["eco_sum"], "eco_cnt": c_in["eco_cnt"] + local["eco_cnt"],
                   "score_sum": c_in["score_sum"] + local["score_sum"],
                   "score_cnt": c_in["score_cnt"] + local["score_cnt"], "last_ts": local["last_ts"], "tail": tail}
        else:
            acc = local
    return carried


def _features(carried: dict[int, dict], windows: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = None
        state = _empty_state()
        for pdf in batches:
            if not len(pdf):
                continue
            own = int(pdf.pop(SLICE).iloc[0])
            if own != pid:
                pid, state = own, carried.get(own, _empty_state())
            out, state = _process(pdf, state, windows)
            yield out
    return run


def sequence_features(purchases: DataFrame, partitions: int | None = None, windows: bool = True) -> DataFrame:
    """Per purchase: gap in whole days, 1-based position, expanding eco means and, with ``windows``, 30-row mean and 5-row slope.

    ``purchases`` must already be cleaned (NaN as null, repeats removed) and
    carry purchase_id, customer_id, purchase_date, purchase_amount,
    is_eco_product and sustainability_score.
    """
    # Ship this module's task functions by value, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    # Without an explicit count, adaptive execution may merge neighbouring ranges,
    # which keeps each partition a contiguous, ordered range.
    ranged = (purchases.repartitionByRange(partitions, *ORDER) if partitions
              else purchases.repartitionByRange(*ORDER)).sortWithinPartitions(*ORDER)
    # The rows carry the number of their range: a task's own number changes when a caller
    # coalesces the result or unites it with another table.
    ranged = ranged.withColumn(SLICE, F.spark_partition_id()).persist(StorageLevel.MEMORY_AND_DISK)
    rows = ranged.mapInPandas(_summaries(), SUMMARY_SCHEMA).collect()
    carried = _chain([r.asDict() for r in rows])
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in purchases.schema.fields) + ", " + OUTPUT_FIELDS
    if windows:
        schema += ", " + WINDOW_FIELDS
    return ranged.mapInPandas(_features(carried, windows), schema)


def with_calendar(df: DataFrame) -> DataFrame:
    return (df.withColumn("month", F.month("purchase_date").cast("int"))
            .withColumn("quarter", F.quarter("purchase_date").cast("int"))
            .withColumn("is_holiday_season",
                        F.when(F.month("purchase_date").isin(11, 12), 1).otherwise(0).cast("int")))

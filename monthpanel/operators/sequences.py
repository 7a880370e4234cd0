"""Coded transaction sequences, the input of a sequence encoder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthpanel.functions.calendar import month_end, month_index
from monthpanel.operators.transactions import PriceIndexError, normalize_amounts
from monthpanel.sources.schemas import TRX_CODE_COLS

CODED_COLS = ["event_type", "event_subtype", "currency", *TRX_CODE_COLS]


def check_months_covered(trx: DataFrame, index: DataFrame) -> None:
    """Fail if the price index lacks a month that has transactions."""
    months = trx.select(F.year("event_time").alias("year"), F.month("event_time").alias("month")).distinct()
    lacking = months.join(index, ["year", "month"], "left_anti").orderBy("year", "month").limit(5).collect()
    if lacking:
        raise PriceIndexError("price index has no " + ", ".join(f"{r['year']}-{r['month']:02d}" for r in lacking))


def code_table(trx: DataFrame, columns: list[str] = CODED_COLS) -> DataFrame:
    """Code of each value of each column: (column_name, value, n_rows, code).

    The most frequent value has code 1; of equally frequent ones the smaller comes first.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    counts = (trx.select(F.inline(pairs)).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows")))
    order = Window.partitionBy("column_name").orderBy(F.desc("n_rows"), "value")
    return counts.withColumn("code", F.row_number().over(order))


def encode_columns(trx: DataFrame, codes: DataFrame, columns: list[str] = CODED_COLS) -> DataFrame:
    """Replace the values of ``columns`` by their codes; null and values without a code become 0.

    Spark broadcasts a column's codes where their size allows it and shuffles otherwise.
    """

    def coded(df: DataFrame, name: str) -> DataFrame:
        own = codes.where(F.col("column_name") == name).select(F.col("value").alias("_value"), F.col("code").alias("_code"))
        return (df.join(own, F.col(name).cast("double") == F.col("_value"), "left")
                .withColumn(name, F.coalesce("_code", F.lit(0))).drop("_value", "_code"))

    return reduce(coded, columns, trx)


def sequence_keys(train: DataFrame, test: DataFrame) -> DataFrame:
    """Every labelled (client, month) and, for the clients to score, the month after their last label."""
    labelled = train.select("client_id", F.col("mon").alias("report_next_end")).unionByName(
        test.select("client_id", F.col("mon").alias("report_next_end")))
    coming = test.groupBy("client_id").agg(month_end(month_index(F.max("mon")) + 1).alias("report_next_end"))
    return labelled.unionByName(coming).distinct()


def transaction_sequences(trx: DataFrame, index: DataFrame, codes: DataFrame, keys: DataFrame) -> DataFrame:
    """Per key, all transactions before the key date's month as arrays of equal length in time order.

    Amounts are in current local money, 0 where missing.  Transactions of the
    same time are ordered by their codes and amount, so reruns give the same
    arrays.  A client's transactions are gathered and sorted once; each of its
    keys then takes the part before its month.  Keys without any have no row.
    """
    fields = ["event_time", *CODED_COLS, "amount"]
    priced = normalize_amounts(trx, index).withColumn("amount", F.coalesce("normal_amount", F.lit(0.0)))
    history = (encode_columns(priced.join(keys.select("client_id").distinct(), "client_id", "left_semi"), codes)
               .groupBy("client_id").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("events")))
    start = F.trunc("report_next_end", "month").cast("timestamp_ntz")
    past = (keys.withColumn("_start", start).join(history, "client_id")
            .select("client_id", "report_next_end", F.filter("events", lambda e: e["event_time"] < F.col("_start")).alias("past"))
            .where(F.size("past") > 0))
    return past.select("client_id", "report_next_end", *[F.col("past")[f].alias(f) for f in fields])

"""Key files: odd ids survive the text, and held-out clients leave the training labels."""

import datetime as dt

from monthpanel.plans.sampling_jobs import training_labels_without_holdouts
from monthpanel.sources.schemas import HOLDOUT_PAIRS, LABELS
from monthpanel.sources.tables import read_keys_csv, write_keys_csv

# Ids made up to break careless text files.
ODD = ["", " ", " a", "a ", "a,b", 'say "x"', '"', '""', "two\nlines", "cr\rlf\r\n", "\\", '\\"', "\u00e9", "e\u0301", "#1", "\t", "null", "A", "a", "x\\,y", " "]


def test_strings_come_back_unchanged(spark, tmp_path):
    rows = [(c, "2022-05-31", "val") for c in ODD] + [(None, None, "val"), ("x", "", "val"), ("x", None, "val")]
    path = write_keys_csv(spark.createDataFrame(rows, HOLDOUT_PAIRS), f"{tmp_path}/keys")
    assert sorted(map(repr, map(tuple, read_keys_csv(spark, path, HOLDOUT_PAIRS).collect()))) == sorted(map(repr, rows))


def test_every_month_of_a_held_out_client_goes(spark, tmp_path):
    out, stay = ODD[::2], ODD[1::2]
    months = [dt.date(2022, 3, 31), dt.date(2022, 4, 30)]
    labels = [(c, m, 0, 0, int(m.month == 3), 0) for c in ODD for m in months] + [(stay[0], months[1], 1, 0, 0, 0)]
    spark.createDataFrame(labels, LABELS).write.parquet(f"{tmp_path}/train_targets.parquet")
    files = [write_keys_csv(spark.createDataFrame([(c, day, split) for c in part] * 2, HOLDOUT_PAIRS), f"{tmp_path}/{split}")
             for part, day, split in ((out[::2], "2022-03-31", "val"), (out[1::2], "soon", "test"))]
    found = training_labels_without_holdouts(spark, str(tmp_path), files).collect()
    assert {(r.client_id, r.report_next_end) for r in found} == {(c, m) for c in stay for m in months}
    assert len(found) == 2 * len(stay)
    assert all(r.is_target == max(r.target_1, r.target_3) for r in found)
    assert [r.target_1 for r in found if (r.client_id, r.report_next_end) == (stay[0], months[1])] == [1]

"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``sql/<job>.sql`` file states in plain SQL (DuckDB dialect, input tables
registered as views under their names) what a job returns, written as joins
and group-bys rather than the windows the Spark jobs use.  Repetitive column
lists are filled in from the same rules that name the job's columns.
"""

from __future__ import annotations

from pathlib import Path

from monthpanel.operators.labels import history_flag_names
from monthpanel.sources.schemas import TARGET_COLS

SQL_DIR = Path(__file__).with_name("sql")
RECENCY_LABELS = [*TARGET_COLS, "is_target"]


def _fragments() -> dict[str, str]:
    flags = history_flag_names()
    sep = ",\n  "
    return {
        "labels": (SQL_DIR / "_labels.sql").read_text().strip(),
        "universe": (SQL_DIR / "_universe.sql").read_text().strip(),
        "geo": (SQL_DIR / "_geo.sql").read_text().strip(),
        "geo_of_year": (SQL_DIR / "_geo.sql").read_text().strip().replace(
            "geo_events", "(SELECT * FROM geo_events WHERE year(event_time) = 2022)"),
        "vectors": (SQL_DIR / "_vectors.sql").read_text().strip(),
        "holdouts": (SQL_DIR / "_holdouts.sql").read_text().strip(),
        "prebuy": sep.join(
            [f"coalesce(max(b.{f}), 0)::INTEGER AS prebuy_{f}" for f in flags]
            + [f"coalesce(sum(b.{f}), 0)::BIGINT AS cnt_prebuy_{f}" for f in flags]),
        "recency": sep.join(
            f"coalesce(s.report_next_end - {agg}(h.mon) FILTER (WHERE h.{lab} = 1), 0)::INTEGER "
            f"AS days_{name}_buy_{lab}"
            for lab in RECENCY_LABELS for agg, name in (("min", "first"), ("max", "last"))),
        "trailing": sep.join(
            f"coalesce(sum(h.{c}) FILTER (WHERE h.mon > last_day(date_trunc('month', s.month_end) "
            f"- to_months({k}))), 0)::BIGINT AS sum_{c}_by_{k}_mon"
            for c in TARGET_COLS for k in range(1, 7)),
        "totals": sep.join(f"sum({f})::BIGINT AS sum_{f}" for f in flags),
        "lags": sep.join(
            [f"coalesce(p.sum_{f}, 0)::BIGINT AS agg_premon_sum_{f}" for f in flags]
            + [f"coalesce(pp.sum_{f}, 0)::BIGINT AS agg_prepremon_sum_{f}" for f in flags]),
    }


def _legacy_geo_fragments() -> dict[str, str]:
    windows = (("half", "ftime_geo_", "true"), ("month", "", "c.in_month"))
    kinds = {"prc_visit": "DOUBLE"}
    profile = [f"CASE WHEN {there} THEN coalesce({w}{lvl}.{stat}, 0)::{kinds.get(stat, 'BIGINT')} END AS {prefix}{stat}_geohash_{lvl}"
               for w, prefix, there in windows for lvl in (4, 5, 6)
               for stat in ("cnt", "sum", "mode", "nunique", "cnt_mode", "prc_visit")]
    rates = []
    for r, prefix in (("r_half", "pre_ftime_"), ("r_month", "pre_mon_")):
        rates += [f"{r}.count_trx::BIGINT AS {prefix}count_trx", f"{r}.uniq_clients AS {prefix}uniq_clients",
                  *[f"{r}.t{k}::BIGINT AS {prefix}cur_sum_target_{k}" for k in range(1, 5)],
                  f"{r}.uniq_clients AS {prefix}cur_uniq_clients",
                  *[f"{r}.t{k} / {r}.uniq_clients AS {prefix}cur_sum_target_{k}__by_clients" for k in range(1, 5)]]
    joins = [f"LEFT JOIN profile {w}{lvl} ON {w}{lvl}.w = '{w}' AND {w}{lvl}.level = {lvl} AND {w}{lvl}.e = c.e "
             f"AND {w}{lvl}.client_id = c.client_id" for w, _, _ in windows for lvl in (4, 5, 6)]
    joins += [f"LEFT JOIN rates r_{w} ON r_{w}.w = '{w}' AND r_{w}.e = c.e AND r_{w}.cell = month4.mode" for w, _, _ in windows]
    return {"legacy_profile": ",\n  ".join(profile), "legacy_rates": ",\n  ".join(rates), "legacy_joins": "\n".join(joins)}


def _centroid_fragments() -> dict[str, str]:
    labels = [*TARGET_COLS, "is_target"]
    sep = ",\n  "
    suffix = {lab: ("" if lab == "is_target" else f"_{lab}") for lab in labels}
    pick = sep.join(f"max(s.cs) FILTER (WHERE s.label = '{lab}' AND s.class = {cls}) AS cos_sim_{lab}_{tag}"
                    for lab in labels for cls, tag in ((1, "good"), (0, "bad")))
    cols = sep.join(f"cos_sim_{lab}_{tag}" for lab in labels for tag in ("good", "bad"))
    contrasts = []
    for lab in labels:
        g, b = f"cos_sim_{lab}_good", f"cos_sim_{lab}_bad"
        contrasts += [f"abs({b} - {g}) AS dist{suffix[lab]}", f"{b} - {g} AS diff{suffix[lab]}",
                      f"{b} / ({g} + 0.000001) AS rel{suffix[lab]}"]
    for tag in ("good", "bad"):
        lst = "[" + ", ".join(f"cos_sim_{lab}_{tag}" for lab in labels) + "]"
        contrasts += [f"list_avg({lst}) AS {tag}_mean", f"list_max({lst}) AS {tag}_max",
                      f"list_min({lst}) AS {tag}_min", f"list_sum({lst}) AS {tag}_sum"]
    return {"cos_pick": pick, "cos_cols": cols, "contrasts": sep.join(contrasts)}


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name`` with its column lists filled in."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    body = (SQL_DIR / "_centroid_body.sql").read_text().strip()
    body = body.replace("{source}", "q" if name.startswith("sequence") else "d")
    text = text.replace("{centroid_body}", body)
    for key, value in {**_fragments(), **_centroid_fragments(), **_legacy_geo_fragments()}.items():
        text = text.replace("{" + key + "}", value)
    return text

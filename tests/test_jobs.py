"""Jobs without reference SQL, checked by round trips, brute force or the rules of their results."""

import csv
import glob
import json
import math
import os
import shutil
import tempfile

import duckdb
from pyspark.sql import functions as F

from ludica.plans import credits, ratings, runlog, summaries
from ludica.plans.credits import _filled_games_sql
from ludica.streaming import ratings as streaming
from tests.test_operators import _union_find


def _copy_dir(src: str) -> str:
    """A private copy of a catalogue folder, so each job gets its own warehouse."""
    out = tempfile.mkdtemp(prefix="ludica-cat-")
    for f in os.listdir(src):
        shutil.copyfile(os.path.join(src, f), os.path.join(out, f))
    return out


def test_streaming_matches_batch_and_survives_restart(spark, sf001):
    src = _copy_dir(sf001)
    first = {r.BGGId: r for r in streaming.streaming_game_ratings(spark, src).collect()}
    again = {r.BGGId: r for r in streaming.streaming_game_ratings(spark, src).collect()}
    assert first == again
    valid = ratings.valid_rows(ratings.read_ratings(spark, src))
    batch = {
        r.BGGId: r
        for r in valid.groupBy("BGGId")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("Rating").alias("m"), F.max("loggedAt").alias("t"))
        .collect()
    }
    assert set(first) == set(batch)
    for k, r in first.items():
        assert r.ratings == batch[k].n and math.isclose(r.meanRating, batch[k].m) and r.lastLoggedAt == batch[k].t


def test_streaming_latest_equals_batch_latest(spark, sf001):
    src = _copy_dir(sf001)
    got = sorted(map(tuple, streaming.streaming_latest_ratings(spark, src).collect()))
    expected = sorted(
        map(tuple, ratings.latest_user_ratings(spark, src).select("BGGId", "user", "Rating", "ratedAt").collect())
    )
    assert got == expected


def test_streaming_daily_counts_leave_out_late_rows(spark, sf001):
    src = _copy_dir(sf001)
    got = {r.day: r for r in streaming.streaming_daily_counts(spark, src).collect()}
    valid = ratings.valid_rows(ratings.read_ratings(spark, src)).where(~streaming.is_late())
    batch = {
        r.day: r
        for r in valid.groupBy(F.to_date("ratedAt").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("BGGId").alias("g"), F.avg("Rating").alias("m"))
        .collect()
    }
    assert set(got) == set(batch)
    for d, r in got.items():
        assert (r.ratings, r.games) == (batch[d].n, batch[d].g) and math.isclose(r.meanRating, batch[d].m)
    # Days emitted as final appear once each, with their complete counts.
    wh = summaries.warehouse_for(spark, src)
    final = wh.read_appended(streaming.DAILY_FINAL).collect()
    assert final and len({r.day for r in final}) == len(final)
    for r in final:
        assert (r.ratings, r.games) == (got[r.day].ratings, got[r.day].games)


def test_metrics_csv_round_trip(spark, sf001, scratch):
    target = os.path.join(scratch, "metrics")
    rows = runlog.export_metrics_csv(spark, sf001, target).orderBy("line").collect()
    files = glob.glob(os.path.join(target, "*.csv"))
    assert len(files) == 1
    with open(files[0], newline="") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == runlog.METRICS_CSV_COLUMNS
    assert len(lines) - 1 == len(rows) == spark.read.parquet(os.path.join(sf001, "run_log.parquet")).count()
    for written, row in zip(lines[1:], rows):
        assert written == [row[c] for c in runlog.METRICS_CSV_COLUMNS]
    assert [r.line for r in rows] == list(range(1, len(rows) + 1))
    assert [r.ts for r in rows] == sorted(r.ts for r in rows)


def test_approx_distinct_raters_within_five_percent(spark, sf001):
    exact = {r.BGGId: r.raters for r in ratings.game_stats_from_ratings(spark, sf001).collect()}
    approx = {r.BGGId: r.raters for r in ratings.approx_distinct_raters(spark, sf001).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quartiles_are_ratings_near_their_rank(spark, sf001):
    current = ratings.latest_user_ratings(spark, sf001).groupBy("BGGId").agg(F.sort_array(F.collect_list("Rating")).alias("rs"))
    values = {r.BGGId: r.rs for r in current.collect()}
    for r in ratings.approx_rating_quantiles(spark, sf001).collect():
        rs = values[r.BGGId]
        assert r.raters == len(rs)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(q * len(rs))
            slack = max(1, 0.01 * len(rs))
            positions = [i + 1 for i, x in enumerate(rs) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_creator_communities_match_union_find(spark, sf001):
    con = duckdb.connect()
    for t in ("game_docs", "designer_links", "publisher_links"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    game_nodes = con.sql(f"WITH {_filled_games_sql()} SELECT fd, fp FROM g").fetchall()
    nodes, edges = set(), []
    for fd, fp in game_nodes:
        names = {"designer:" + n.strip() for n in fd if n and n.strip() and n.strip() != "(Uncredited)"}
        names |= {"publisher:" + n.strip() for n in fp if n and n.strip() and n.strip() != "(Uncredited)"}
        names = sorted(names)
        nodes.update(names)
        edges += [(names[0], n) for n in names[1:]]
    expected = _union_find(sorted(nodes), edges)
    got = {f"{r.role}:{r.name}": r for r in credits.creator_communities(spark, sf001).collect()}
    assert set(got) == nodes
    sizes = {}
    for root in expected.values():
        sizes[root] = sizes.get(root, 0) + 1
    for n, r in got.items():
        assert r.community == expected[n] and r.size == sizes[expected[n]]


def test_flag_matrices_and_pair_counts_match_brute_force(spark, sf001):
    import pandas as pd

    def fold(table):
        pdf = pd.read_parquet(os.path.join(sf001, table + ".parquet"))
        names = [c for c in pdf.columns if c not in ("id", "fileRow")]
        best = {}
        for row in pdf.itertuples(index=False):
            d = row._asdict()
            gid = "".join(str(d["id"]).split())
            got = [n for n in names if d[n] is not None and d[n].strip() == "1"]
            if gid and got and (gid not in best or d["fileRow"] > best[gid][0]):
                best[gid] = (d["fileRow"], got)
        return {k: v[1] for k, v in best.items()}

    d, p = fold("designer_flags"), fold("publisher_flags")
    got = {(r.matrix, r.id): r.names for r in credits.read_flag_matrices(spark, sf001).collect()}
    assert got == {**{("designers", k): v for k, v in d.items()}, **{("publishers", k): v for k, v in p.items()}}
    pairs = {}
    for gid in set(d) & set(p):
        for a in d[gid]:
            for b in p[gid]:
                pairs[(a, b)] = pairs.get((a, b), 0) + 1
    src = _copy_dir(sf001)
    counts = {(r.designer, r.publisher): r.gamesCount for r in summaries.build_pair_counts(spark, src).collect()}
    assert counts == pairs


def test_refresh_twice_changes_nothing(spark, sf001):
    src = _copy_dir(sf001)
    first = sorted(map(tuple, summaries.refresh_all_summaries(spark, src).collect()))
    second = sorted(map(tuple, summaries.refresh_all_summaries(spark, src).collect()))
    assert first == second
    counts = dict(first)
    assert counts["rank_cache"] == counts["theme_count_rank"]
    assert counts["games"] >= counts["rank_cache"]


def test_served_queries_both_branches(spark, sf001):
    from tests.compare import assert_same_rows

    src = _copy_dir(sf001)
    wh = summaries.warehouse_for(spark, src)
    cases = [
        (summaries.served_mechanics, summaries.SERVED_MECHANICS_SQL, summaries.MECHANIC_STATS),
        (summaries.served_themes, summaries.SERVED_THEMES_SQL, summaries.THEME_COUNTS),
        (summaries.served_pairs, summaries.SERVED_PAIRS_SQL, summaries.PAIR_STATS),
        (summaries.served_ranks, summaries.SERVED_RANKS_SQL, summaries.RANK_CACHE),
    ]
    for job, sql, table in cases:
        assert wh.read(table) is None
        fallback = job(spark, src)
        if job is summaries.served_ranks:
            # Without the cache: top five by shrunk average, rank columns null.
            assert all(r.rankQuality is None and r.bayesAvg is not None for r in fallback.collect())
        elif job is summaries.served_pairs:
            assert fallback.count() == 20
        else:
            assert_same_rows(fallback, src, sql)
    years = summaries.served_years(spark, src).collect()
    assert len(years) == 5 and all(r.bestId is not None and r.gamesCount is None for r in years)
    summaries.refresh_all_summaries(spark, src)
    for job, sql, _ in cases:
        assert_same_rows(job(spark, src), src, sql)
    assert_same_rows(summaries.served_years(spark, src), src, summaries.SERVED_YEARS_SQL)


def _split_log_catalogue(sf_dir: str) -> tuple[str, str]:
    """A catalogue copy whose rating log arrives as two files, split at one log time; returns the
    folder and the path of the second file, which is held back."""
    import pandas as pd

    src = _copy_dir(sf_dir)
    log = pd.read_parquet(os.path.join(src, "user_ratings.parquet"))
    os.remove(os.path.join(src, "user_ratings.parquet"))
    cut = log["loggedAt"].sort_values().iloc[len(log) // 2]
    log[log["loggedAt"] <= cut].to_parquet(os.path.join(src, "user_ratings_1.parquet"), index=False)
    later = os.path.join(tempfile.mkdtemp(prefix="ludica-later-"), "user_ratings_2.parquet")
    log[log["loggedAt"] > cut].to_parquet(later, index=False)
    return src, later


def _batch_game_ratings(spark, paths):
    from ludica.sources.inputs import USER_RATINGS

    valid = ratings.valid_rows(spark.read.schema(USER_RATINGS).parquet(*paths))
    return {
        r.BGGId: (r.n, r.t)
        for r in valid.groupBy("BGGId").agg(F.count(F.lit(1)).alias("n"), F.max("loggedAt").alias("t")).collect()
    }


def test_streaming_resumes_with_a_later_file(spark, sf001):
    src, later = _split_log_catalogue(sf001)
    first = {r.BGGId: (r.ratings, r.lastLoggedAt) for r in streaming.streaming_game_ratings(spark, src).collect()}
    assert first == _batch_game_ratings(spark, [os.path.join(src, "user_ratings_1.parquet")])
    days_first = streaming.streaming_daily_counts(spark, src).count()
    shutil.copy(later, os.path.join(src, "user_ratings_2.parquet"))
    both = [os.path.join(src, f) for f in ("user_ratings_1.parquet", "user_ratings_2.parquet")]
    second = {r.BGGId: (r.ratings, r.lastLoggedAt) for r in streaming.streaming_game_ratings(spark, src).collect()}
    assert second == _batch_game_ratings(spark, both)
    wh = summaries.warehouse_for(spark, src)
    latest = sorted(map(tuple, streaming.streaming_latest_ratings(spark, src).collect()))
    rows = spark.read.schema(ratings.read_ratings(spark, sf001).schema).parquet(*both)
    expected = sorted(map(tuple, ratings.current_ratings(rows).select("BGGId", "user", "Rating", "ratedAt").collect()))
    assert latest == expected
    daily = streaming.streaming_daily_counts(spark, src).collect()
    assert len(daily) >= days_first
    final = wh.read_appended(streaming.DAILY_FINAL).collect()
    assert len({r.day for r in final}) == len(final)
    totals = {r.day: (r.ratings, r.games) for r in daily}
    assert all(totals[r.day] == (r.ratings, r.games) for r in final)

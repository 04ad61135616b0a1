"""CSV inputs read into the same shapes as the Parquet inputs give the same job results."""

import csv
import os

import pandas as pd

from ludica.plans.credits import flag_names, split_tokens
from ludica.sources.csv import read_lines_lenient, read_links_csv


def _write_csv(path, header, rows):
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        for r in rows:
            w.writerow(["" if v is None else v for v in r])


def test_ragged_matrix_csv_folds_like_parquet(spark, sf001, scratch):
    pdf = pd.read_parquet(os.path.join(sf001, "designer_flags.parquet")).sort_values("fileRow")
    cols = [c for c in pdf.columns if c != "fileRow"]
    rows = []
    for r in pdf[cols].astype(object).where(pdf[cols].notna(), None).values.tolist():
        while r and r[-1] is None:  # short source rows end early
            r = r[:-1]
        rows.append(r)
    path = os.path.join(scratch, "flags.csv")
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(cols)
        for r in rows:
            w.writerow(["" if v is None else v for v in r])
    from ludica.sources.csv import read_csv_text

    got = {r.id: r.names for r in flag_names(read_csv_text(spark, path)).collect()}
    expected = {r.id: r.names for r in flag_names(spark.read.parquet(os.path.join(sf001, "designer_flags.parquet"))).collect()}
    assert got == expected


def test_links_csv_and_lenient_lines(spark, sf001, scratch):
    pdf = pd.read_parquet(os.path.join(sf001, "designer_links.parquet")).sort_values("fileRow")
    path = os.path.join(scratch, "designers.csv")
    _write_csv(path, ["BGGId", "Designer"], pdf[["BGGId", "Designer"]].astype(object).where(pdf.notna(), None).values.tolist())
    links = read_links_csv(spark, path, "Designer").orderBy("fileRow").collect()
    assert [(r.BGGId, r.Designer or None) for r in links] == [
        (int(a), b if b else None) for a, b in pdf[["BGGId", "Designer"]].itertuples(index=False)
    ]
    # A made-up line with a stray quote: quotes carry no meaning and the quoted comma splits.
    with open(path, "a") as fh:
        fh.write('42,"Ann, Bo\n')
    lines = read_lines_lenient(spark, path).orderBy("fileRow")
    last = lines.select("fileRow", split_tokens("raw").alias("names")).collect()[-1]
    assert last.names == ["42", '"Ann', "Bo"]
    assert last.fileRow == len(pdf) + 1


def test_storage_order_numbering_over_many_splits(spark, scratch):
    from ludica.sources.csv import read_csv_text

    # Two made-up files, one large enough to be read in several splits.
    first = os.path.join(scratch, "multi", "a.csv")
    second = os.path.join(scratch, "multi", "b.csv")
    os.makedirs(os.path.dirname(first))
    _write_csv(first, ["k", "v"], [[i, f"a{i}"] for i in range(20000)])
    _write_csv(second, ["k", "v"], [[i, f"b{i}"] for i in range(50)])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        df = read_csv_text(spark, os.path.join(scratch, "multi"), multi_line=False)
        rows = df.orderBy("fileRow").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert df.rdd.getNumPartitions() > 1
    assert [r.fileRow for r in rows] == list(range(1, 20051))
    assert [r.v for r in rows] == [f"a{i}" for i in range(20000)] + [f"b{i}" for i in range(50)]

"""Designers and publishers: filling credits from the link files, leaderboards, coverage, communities.

The nested dump leaves `designers` and `publishers` empty for about a quarter of games. The link files
hold one (game, name) per line; a game's list is rebuilt from them in line order with a per-game
`collect_list` (one game's credits are few) and left-joined on the game id. Leaderboards group by name,
where a few famous names cover many games; partial aggregation merges those rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.functions.numbers import nonzero
from ludica.functions.tags import UNCREDITED, array_count, nonempty_or
from ludica.functions.text import strip_ws
from ludica.operators.components import connected_components
from ludica.operators.latest import current_games
from ludica.session import computed_once
from ludica.sources.inputs import read_input

ROLE_COLUMNS = {"designers": ("designer_links", "Designer"), "publishers": ("publisher_links", "Publisher")}


def link_lists(links: DataFrame, name_col: str, id_col: str = "BGGId") -> DataFrame:
    """Per game id, its non-null, non-empty names in line order, repeats kept: (id, names)."""
    named = links.where(F.col(name_col).isNotNull() & (F.col(name_col) != ""))
    grouped = named.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct("fileRow", name_col))).alias("_l"))
    return grouped.select(F.col(id_col).alias("_linkId"), F.col(f"_l.{name_col}").alias("_names"))


def fill_credits(spark: SparkSession, source_dir: str, games: DataFrame, roles=("designers", "publishers")) -> DataFrame:
    """Replace empty `designers` / `publishers` arrays with the names of the link files."""
    out = games
    for role in roles:
        table, name_col = ROLE_COLUMNS[role]
        lists = link_lists(read_input(spark, source_dir, table), name_col)
        out = out.join(lists, out["bggId"] == lists["_linkId"], "left")
        out = out.withColumn(role, nonempty_or(role, "_names")).drop("_linkId", "_names")
    return out


def credit_entries(spark: SparkSession, source_dir: str, games: DataFrame, role: str) -> DataFrame:
    """(bggId, name, copies): each name of a game's filled credit list and how often it occurs there.

    The game's own list counts when it is non-empty; otherwise its link-file lines do. Both sides are
    counted with partial aggregation, so a game listed on a huge number of lines is folded map-side
    and no game's names are gathered into one row.
    """
    table, name_col = ROLE_COLUMNS[role]
    own = (
        games.select("bggId", F.explode(role).alias("name"))
        .groupBy("bggId", "name")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    without = games.where(array_count(role) == 0).select("bggId")
    links = (
        read_input(spark, source_dir, table)
        .where(F.col(name_col).isNotNull() & (F.col(name_col) != ""))
        .groupBy(F.col("BGGId").alias("bggId"), F.col(name_col).alias("name"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return own.unionByName(links.join(without, "bggId", "left_semi"))


def credited_names(spark: SparkSession, source_dir: str, games: DataFrame, role: str) -> DataFrame:
    """(bggId, name): distinct cleaned names per game (trimmed; empty and '(Uncredited)' skipped)."""
    entries = credit_entries(spark, source_dir, games, role)
    name = strip_ws("name")
    return (
        entries.select("bggId", name.alias("name"))
        .where(F.col("name").isNotNull() & (F.col("name") != "") & (F.col("name") != UNCREDITED))
        .distinct()
    )


def _leaderboard(spark: SparkSession, source_dir: str, role: str, key: str, extra: list[Column]) -> DataFrame:
    games = current_games(
        read_input(spark, source_dir, "game_docs"),
        ["exportedAt", "numRatings", "avgRating", "year", "popularity", role],
    )
    names = credited_names(spark, source_dir, games, role)
    rows = names.join(games.drop(role), "bggId").withColumnRenamed("name", key)
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("games"), F.avg(nonzero("avgRating")).alias("meanRating"), *extra
    )


def designer_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per designer (credits filled from the link file): games, mean rating, total ratings, active years."""
    valid_year = F.when(F.col("year") >= 1000, F.col("year"))
    return _leaderboard(
        spark,
        source_dir,
        "designers",
        "designer",
        [
            F.coalesce(F.sum("numRatings"), F.lit(0)).cast("long").alias("sumNumRatings"),
            F.min(valid_year).alias("firstYear"),
            F.max(valid_year).alias("lastYear"),
        ],
    )


def publisher_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per publisher (credits filled from the link file): games, mean rating, total owners."""
    return _leaderboard(
        spark,
        source_dir,
        "publishers",
        "publisher",
        [F.coalesce(F.sum("popularity.numOwned"), F.lit(0)).cast("long").alias("sumOwned")],
    )


def credit_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games with designers and publishers, from the dump alone and after filling from the link files."""
    games = current_games(read_input(spark, source_dir, "game_docs"), ["exportedAt", "numRatings", "designers", "publishers"])
    for role, (table, name_col) in ROLE_COLUMNS.items():
        linked = (
            read_input(spark, source_dir, table)
            .where(F.col(name_col).isNotNull() & (F.col(name_col) != ""))
            .select(F.col("BGGId").alias(f"_{role}Id"))
            .distinct()
        )
        games = games.join(linked, games["bggId"] == linked[f"_{role}Id"], "left")
    has_d = array_count("designers") > 0
    has_p = array_count("publishers") > 0
    fill_d = has_d | F.col("_designersId").isNotNull()
    fill_p = has_p | F.col("_publishersId").isNotNull()
    one = games.agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(has_d).alias("d0"),
        F.count_if(has_p).alias("p0"),
        F.count_if(has_d | has_p).alias("e0"),
        F.count_if(fill_d).alias("d1"),
        F.count_if(fill_p).alias("p1"),
        F.count_if(fill_d | fill_p).alias("e1"),
    )

    def stage(label: str, i: int) -> Column:
        return F.struct(
            F.lit(label).alias("stage"),
            F.col("games"),
            F.col(f"d{i}").alias("withDesigners"),
            F.col(f"p{i}").alias("withPublishers"),
            F.col(f"e{i}").alias("withEither"),
            (F.col("games") - F.col(f"e{i}")).alias("withNeither"),
        )

    return one.select(F.inline(F.array(stage("dump", 0), stage("filled", 1))))


def creator_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Designers and publishers grouped into communities connected through shared games.

    Each game links its credited people as a star around its smallest node rather than as all pairs,
    which keeps the same components with one edge per credit.

    Games and credits are stored on the way. Everything is keyed by the game, so Spark would otherwise run all
    their joins and aggregations in one stage, where a task holds the memory of all of them at once.
    """
    games = current_games(read_input(spark, source_dir, "game_docs"), ["exportedAt", "numRatings", "designers", "publishers"])
    games = computed_once(games.select("bggId", *ROLE_COLUMNS))
    designers, publishers = (
        computed_once(
            credited_names(spark, source_dir, games, role).select("bggId", F.concat(F.lit(f"{role[:-1]}:"), "name").alias("node"))
        )
        for role in ROLE_COLUMNS
    )
    nodes_of_games = designers.unionByName(publishers)
    hubs = nodes_of_games.groupBy("bggId").agg(F.min("node").alias("src"))
    edges = nodes_of_games.join(hubs, "bggId").where(F.col("node") != F.col("src")).select(
        "src", F.col("node").alias("dst")
    )
    nodes = nodes_of_games.select("node").distinct()
    labels = connected_components(nodes, edges)  # node, component (smallest node of its component)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    out = labels.join(sizes, "component")
    return out.select(
        F.substring_index("node", ":", 1).alias("role"),
        F.expr("substring(node, length(substring_index(node, ':', 1)) + 2)").alias("name"),
        F.col("component").alias("community"),
        "size",
    )


# --------------------------------------------------------------------------------------------
# Lenient line tokenising and indicator matrices
# --------------------------------------------------------------------------------------------
def split_tokens(col: Column | str) -> Column:
    """Split on every comma, trim each piece, drop empty pieces; order kept, '0' kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.transform(F.split(c, ",", -1), lambda x: strip_ws(x)), lambda x: x != "")


def credit_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line of both link files as comma-joined text and its name tokens."""
    frames = []
    for role, (table, name_col) in ROLE_COLUMNS.items():
        links = read_input(spark, source_dir, table)
        raw = F.concat(F.col("BGGId").cast("string"), F.lit(","), F.coalesce(F.col(name_col), F.lit("")))
        frames.append(links.select(F.lit(role).alias("source"), "fileRow", raw.alias("raw")))
    lines = frames[0].unionByName(frames[1])
    return lines.select("source", "fileRow", "raw", split_tokens("raw").alias("names"))


def tokenize_credit_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the credit files as comma-joined lines, split them into tokens, and replace the token table."""
    from ludica.operators.tables import Warehouse
    from ludica.session import default_warehouse

    wh = Warehouse(spark, default_warehouse(spark, source_dir))
    stamped = credit_lines(spark, source_dir).withColumn("_importedAt", F.current_timestamp())
    written = wh.overwrite("credit_tokens", stamped)
    return written.select("source", "fileRow", "raw", "names")


MATRICES = {"designers": "designer_flags", "publishers": "publisher_flags"}


def flag_names(matrix: DataFrame, id_col: str = "id", line_col: str = "fileRow") -> DataFrame:
    """Fold a 0/1 matrix into (id, names): headers of cells whose trimmed text is exactly '1'.

    Ids are trimmed of white space; empty ids and rows without names are dropped; per id the latest line wins.
    Short source rows arrive as null cells, which count as absent.
    """
    name_cols = [c for c in matrix.columns if c not in (id_col, line_col)]
    if not name_cols:
        raise ValueError("indicator matrix has no name columns beyond the id")
    ones = F.filter(
        F.array(*[F.when(strip_ws(F.col(c)) == "1", F.lit(c)) for c in name_cols]), lambda n: n.isNotNull()
    )
    rows = matrix.select(
        strip_ws(F.col(id_col)).alias("id"),
        F.col(line_col).alias("_line"),
        ones.alias("names"),
    ).where((F.col("id") != "") & (F.size("names") > 0))
    latest = rows.groupBy("id").agg(F.max_by("names", "_line").alias("names"))
    return latest


def read_flag_matrices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each designer or publisher indicator matrix folded into one list of credited names per game id."""
    frames = [
        flag_names(read_input(spark, source_dir, table)).select(F.lit(m).alias("matrix"), "id", "names")
        for m, table in MATRICES.items()
    ]
    return frames[0].unionByName(frames[1])


# --------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the credit questions.
# --------------------------------------------------------------------------------------------
def _filled_games_sql() -> str:
    from ludica.plans.catalogue import CURRENT_GAMES_SQL

    return f"""
cur AS ({CURRENT_GAMES_SQL}),
dl AS (SELECT BGGId, list(Designer ORDER BY fileRow) AS names FROM designer_links
       WHERE Designer IS NOT NULL AND Designer <> '' GROUP BY BGGId),
pl AS (SELECT BGGId, list(Publisher ORDER BY fileRow) AS names FROM publisher_links
       WHERE Publisher IS NOT NULL AND Publisher <> '' GROUP BY BGGId),
g AS (SELECT cur.*,
        CASE WHEN len(coalesce(cur.designers, [])) > 0 THEN cur.designers ELSE coalesce(dl.names, []) END AS fd,
        CASE WHEN len(coalesce(cur.publishers, [])) > 0 THEN cur.publishers ELSE coalesce(pl.names, []) END AS fp
      FROM cur LEFT JOIN dl ON dl.BGGId = cur.bggId LEFT JOIN pl ON pl.BGGId = cur.bggId)"""


DESIGNER_LEADERBOARD_SQL = f"""
WITH {_filled_games_sql()},
x AS (SELECT DISTINCT bggId, trim(unnest(fd)) AS designer, avgRating, numRatings, year FROM g)
SELECT designer, count(*) AS games, avg(nullif(avgRating, 0)) AS meanRating,
       CAST(coalesce(sum(numRatings), 0) AS BIGINT) AS sumNumRatings,
       min(year) FILTER (WHERE year >= 1000) AS firstYear, max(year) FILTER (WHERE year >= 1000) AS lastYear
FROM x WHERE designer <> '' AND designer <> '(Uncredited)' GROUP BY designer
"""

PUBLISHER_LEADERBOARD_SQL = f"""
WITH {_filled_games_sql()},
x AS (SELECT DISTINCT bggId, trim(unnest(fp)) AS publisher, avgRating, popularity.numOwned AS owned FROM g)
SELECT publisher, count(*) AS games, avg(nullif(avgRating, 0)) AS meanRating,
       CAST(coalesce(sum(owned), 0) AS BIGINT) AS sumOwned
FROM x WHERE publisher <> '' AND publisher <> '(Uncredited)' GROUP BY publisher
"""

CREDIT_COVERAGE_SQL = f"""
WITH {_filled_games_sql()},
f AS (SELECT len(coalesce(designers, [])) > 0 AS hd, len(coalesce(publishers, [])) > 0 AS hp,
             len(fd) > 0 AS fd_, len(fp) > 0 AS fp_ FROM g)
SELECT 'dump' AS stage, count(*) AS games, count(*) FILTER (WHERE hd) AS withDesigners,
       count(*) FILTER (WHERE hp) AS withPublishers, count(*) FILTER (WHERE hd OR hp) AS withEither,
       count(*) - count(*) FILTER (WHERE hd OR hp) AS withNeither FROM f
UNION ALL
SELECT 'filled', count(*), count(*) FILTER (WHERE fd_), count(*) FILTER (WHERE fp_),
       count(*) FILTER (WHERE fd_ OR fp_), count(*) - count(*) FILTER (WHERE fd_ OR fp_) FROM f
"""

TOKENIZE_CREDIT_LINES_SQL = """
WITH l AS (SELECT 'designers' AS source, fileRow, CAST(BGGId AS VARCHAR) || ',' || coalesce(Designer, '') AS raw
           FROM designer_links
           UNION ALL
           SELECT 'publishers', fileRow, CAST(BGGId AS VARCHAR) || ',' || coalesce(Publisher, '') FROM publisher_links)
SELECT source, fileRow, raw, list_filter(list_transform(string_split(raw, ','), lambda x: trim(x)), lambda x: x <> '') AS names FROM l
"""


def _fold_matrix_sql(table: str, matrix: str) -> str:
    return f"""
SELECT '{matrix}' AS matrix, id, arg_max(names, fileRow) AS names FROM (
  SELECT id, fileRow, list_filter(list_transform(generate_series(1, len(cells)),
           lambda i: CASE WHEN trim(cells[i]) = '1' THEN hdr[i] END), lambda x: x IS NOT NULL) AS names
  FROM (SELECT regexp_replace(id, '\\s', '', 'g') AS id, fileRow, list_value(*COLUMNS(* EXCLUDE (id, fileRow))) AS cells
        FROM {table}),
       (SELECT list(column_name) AS hdr FROM (DESCRIBE SELECT * FROM {table}) WHERE column_name NOT IN ('id', 'fileRow'))
) WHERE id <> '' AND len(names) > 0 GROUP BY id
"""


# Reference SQL (DuckDB dialect) for folding the indicator matrices.
READ_FLAG_MATRICES_SQL = (
    _fold_matrix_sql("designer_flags", "designers") + "UNION ALL" + _fold_matrix_sql("publisher_flags", "publishers")
)

"""Catalogue jobs against their reference SQL, plus the laws they promise."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trackstats import schemas
from trackstats.operators import integrity
from trackstats.plans import catalogue
from trackstats.sources.tables import load_catalogue
from tests.oracle import assert_same_rows

CASES = [
    (catalogue.flatten_catalogue, catalogue.FLATTEN_CATALOGUE_DUCKDB),
    (catalogue.catalogue_summary_counts, catalogue.CATALOGUE_SUMMARY_COUNTS_DUCKDB),
    (catalogue.primary_key_check, catalogue.PRIMARY_KEY_CHECK_DUCKDB),
    (catalogue.foreign_key_check, catalogue.FOREIGN_KEY_CHECK_DUCKDB),
    (catalogue.cascade_delete, catalogue.CASCADE_DELETE_DUCKDB),
    (catalogue.typed_rebuild, catalogue.TYPED_REBUILD_DUCKDB),
    (catalogue.clean_utf8, catalogue.CLEAN_UTF8_DUCKDB),
    (catalogue.conform_types, catalogue.CONFORM_TYPES_DUCKDB),
    (catalogue.inline_table, catalogue.INLINE_TABLE_DUCKDB),
    (catalogue.union_positional, catalogue.UNION_POSITIONAL_DUCKDB),
    (catalogue.union_widening, catalogue.UNION_WIDENING_DUCKDB),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), root, sql)


def test_cascade_adds_no_orphan(spark, odd):
    cat = load_catalogue(spark, odd)
    before = integrity.foreign_key_orphans(cat).groupBy("child_table", "child_column").agg(F.sum("n").alias("n"))
    doomed = cat["audio_features"].where(F.col("tempo") == 0.0).select("id")
    pruned = integrity.cascade_delete(cat, "audio_features", doomed)
    after = integrity.foreign_key_orphans(pruned).groupBy("child_table", "child_column").agg(F.sum("n").alias("n"))
    b = {(r[0], r[1]): r[2] for r in before.collect()}
    a = {(r[0], r[1]): r[2] for r in after.collect()}
    for key, n in a.items():
        assert n <= b.get(key, 0), key


def test_planted_key_faults_are_found(spark):
    # Made-up catalogue rows with a repeated id, a NULL id and orphan genre references.
    cat = {t: spark.createDataFrame([], schemas.CATALOGUE[t]) for t in schemas.CATALOGUE_TABLES}
    cat["genres"] = spark.createDataFrame([("pop",), ("pop",), (None,), ("rock",)], "id string")
    cat["r_artist_genre"] = spark.createDataFrame(
        [("pop", "a1"), ("Pop", "a1"), ("pop ", "a1"), ("Pop", "a2"), (None, "a3")], "genre_id string, artist_id string"
    )
    pk = {(r.table_name, r.id): r.n for r in integrity.primary_key_violations(cat).collect()}
    assert pk == {("genres", "pop"): 2, ("genres", None): 1}
    fk = {(r.child_table, r.child_column, r.value): r.n for r in integrity.foreign_key_orphans(cat).collect()}
    assert fk[("r_artist_genre", "genre_id", "Pop")] == 2
    assert fk[("r_artist_genre", "genre_id", "pop ")] == 1
    assert ("r_artist_genre", "genre_id", "pop") not in fk
    assert fk[("r_artist_genre", "artist_id", "a1")] == 3


def test_clean_utf8_drops_invalid_bytes(spark):
    from trackstats.operators.cleaning import clean_utf8

    # Made-up strings for the test: one with an invalid byte between 'a' and 'b'.
    raw = spark.createDataFrame([(bytearray(b"a\xffb"),), (bytearray("x�y".encode()),), (None,)], "b binary")
    df = raw.selectExpr("cast(b as string) as s", "1 as n")
    out = clean_utf8(df)
    assert [r.s for r in out.collect()] == ["ab", "x�y", None]
    assert [r.s for r in clean_utf8(out).collect()] == ["ab", "x�y", None]


def test_lenient_number_parsing(spark):
    from trackstats.functions.parsing import text_to_double, text_to_long

    # Made-up export values, junk included.
    df = spark.createDataFrame(
        [("12.7",), (" 7 ",), ("1e2",), ("abc",), ("3000000000",), ("99999999999999999999",), ("-1",),
         ("NaN",), ("0,5",), ("",), (None,), (" 1.2e-05 ",), ("5d",)],
        "s string",
    )
    got = [(r[0], r[1]) for r in df.select(text_to_long("s"), text_to_double("s")).collect()]
    assert [g[0] for g in got] == [12, 7, None, None, 3000000000, None, -1, None, None, None, None, None, None]
    assert [g[1] for g in got] == [12.7, 7.0, 100.0, None, 3e9, 1e20, -1.0, None, None, None, None, 1.2e-05, None]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_track_multiplicity_counts_flat_rows(spark, request, folder):
    from trackstats.operators.catalogue import flatten, track_multiplicity

    cat = load_catalogue(spark, request.getfixturevalue(folder))
    want = {r["id"]: r["count"] for r in flatten(cat).groupBy("id").count().collect()}
    got = {r["id"]: r["rows"] for r in track_multiplicity(cat).collect()}
    assert got == want


def test_invalid_text_keeps_a_genuine_replacement_character(spark):
    from trackstats.operators.cleaning import clean_utf8

    # Made-up bytes: invalid ones around characters of each length, cut characters, a surrogate.
    kept = "a\ufffdé€😀b"
    raw = [b"a\xff\xef\xbf\xbd\xc3" + "é€😀".encode() + b"\xe2\x82b\xed\xa0\x80", b"\xc0\x80\xf5", b"\xe2\x28"]
    df = spark.createDataFrame([(bytearray(r),) for r in raw], "b binary").selectExpr("cast(b as string) as s")
    assert [r.s for r in clean_utf8(df).collect()] == [kept, "", "("]


def test_untyped_tables_are_rebuilt_with_declared_types(spark, odd, tmp_path):
    from trackstats.sources.versions import current_version
    from trackstats.sources.workspace import output_path

    # All columns as text, one made-up bad value, and a further column.
    for t, df in load_catalogue(spark, odd).items():
        text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
        if t == "tracks":
            text = text.withColumn("popularity", F.when(F.col("popularity") == "7", "seven").otherwise(F.col("popularity"))).withColumn("note", F.lit("x"))
        text.write.parquet(f"{tmp_path}/{t}.parquet")
    catalogue.typed_rebuild(spark, str(tmp_path)).collect()
    tracks = spark.read.parquet(current_version(spark, output_path(spark, "catalogue_typed")) + "/tracks")
    declared = {f.name: f.dataType for f in schemas.CATALOGUE["tracks"].fields}
    assert {f.name: f.dataType for f in tracks.schema.fields if f.name != "note"} == declared
    assert {r.note for r in tracks.select("note").distinct().collect()} == {"x"}
    want = load_catalogue(spark, odd)["tracks"].withColumn("popularity", F.when(F.col("popularity") != 7, F.col("popularity")))
    got = tracks.select(*want.columns)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_a_missing_declared_column_is_an_error(spark, odd):
    cat = load_catalogue(spark, odd)
    with pytest.raises(ValueError, match="popularity"):
        catalogue.typed_catalogue({**cat, "tracks": cat["tracks"].drop("popularity")})


def test_results_outlive_the_next_run(spark, odd, sf001):
    first = catalogue.flatten_catalogue(spark, odd)
    rows = first.count()
    catalogue.flatten_catalogue(spark, sf001)
    assert first.where(F.col("id").isNotNull() | F.col("id").isNull()).count() == rows

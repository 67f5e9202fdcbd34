from corpus_pipeline import clean_lines, drop_repeats
from ledgerloom.functions import lineage


def test_stages_leave_no_copy_of_the_documents(spark):
    line = " ".join(f"word{i}" for i in range(25)) + "."
    docs = spark.createDataFrame([(1, f"{line}\nclick here", 0), (2, "short", 0), (3, None, 0)], "doc_id long, text string, n_chars long")
    before = set(lineage._folders)
    assert [tuple(r) for r in clean_lines(spark, docs, "").collect()] == [(1, line, len(line))]
    assert set(lineage._folders) == before
    drop_repeats(spark, docs, "")
    left = [spark.read.parquet(f).columns for f in lineage._folders if f not in before]
    assert not [c for c in left if "text" in c]


def test_a_step_deletes_the_tables_of_the_one_before_it(spark):
    before = set(lineage._folders)
    out = lineage.stored_in_turn(spark.range(5), [lambda df: df.where("id > 0"), lambda df: lineage.stored(df).where("id > 1")])
    assert out.count() == 3 and len(set(lineage._folders) - before) == 1

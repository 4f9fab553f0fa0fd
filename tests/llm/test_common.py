from territoria.llm.common import with_mark, without


def test_rows_without_keys_of_members_stay_when_those_are_too_many_to_broadcast(spark):
    rows = [(i % 50 if i % 7 else None, f"t{i}") for i in range(400)] + [(3, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    members = spark.createDataFrame([(i, f"t{i}") for i in range(0, 50, 2)] + [(None, "t7"), (3, None), (None, None)], "id long, t string")
    gone = {tuple(r) for r in members.collect()}
    marked = with_mark(docs, members, {"doc_id": "id", "text": "t"}, "maybe").collect()
    assert {tuple(r)[:2] for r in marked if r.maybe} >= gone & set(rows)
    assert sum(r.maybe for r in marked) < 60  # few others share a member's bit
    dropped = members.withColumnsRenamed({"id": "doc_id", "t": "text"})
    for limit in (0, 1000):
        left = without(docs, dropped, ["doc_id", "text"], broadcast_rows=limit)
        assert left.columns == docs.columns
        assert sorted(map(str, left.collect())) == sorted(str(r) for r in docs.collect() if tuple(r) not in gone)


def test_many_members_are_broadcast_as_a_bitmap_only(spark):
    docs = spark.range(300_000).selectExpr("id as doc_id", "id % 7 as key")
    left = without(docs, docs.filter("doc_id % 2 = 0"), ["doc_id", "key"])
    assert left.count() == 150_000
    hinted = left._jdf.queryExecution().optimizedPlan().toString().split("strategy=broadcast")
    assert len(hinted) == 3  # the bitmap, for unmarked and for marked rows
    assert all("LeftAnti" not in part.splitlines()[-1] for part in hinted[:-1])

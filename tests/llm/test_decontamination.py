"""Benchmark questions hidden in made-up documents: verbatim, re-parameterised and merely similar."""

from __future__ import annotations

from sheetwise.llm.decontamination import drop_leaking_documents, find_benchmark_leaks

QUESTION = ("Tom buys 12 apples and 3.5 kg of pears, then Tom gives 12 apples away to a friend who waits near the old "
            "bridge at the end of the market")
SHORT = "How many moons does the planet have"
ITEMS = [(0, QUESTION), (1, SHORT), (2, None), (3, "two words"), (4, ""), (5, "1 2 3 4 5 6 7 8 9 10 11 12 13 14")]
FILLER = " ".join(f"filler{k}x" for k in range(40))


def test_leaks_and_clean_documents(spark, make_docs):
    other = QUESTION.replace("Tom", "Élise").replace("12", "7,000").replace("kg", "pounds")
    texts = [f"{FILLER} and {QUESTION} {FILLER}", f"{FILLER} {other}", other.replace("7,000", "8", 1), FILLER, None, "",
             SHORT + "?", "two words", "5 6 7 8 9 10 11 12 13 14 15 16 17 18", "1 2 3 4 5 6 7 8 9 10 11 12 13 14",
             " ".join(QUESTION.split()[:12]), FILLER * 5000 + QUESTION]
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in find_benchmark_leaks(spark, make_docs(texts), benchmark).collect()}
    assert sorted(got) == [(0, 0), (1, 0), (2, 0), (6, 1), (9, 5), (11, 0)]
    assert [got[k, 0]["changed"] for k in (0, 1, 11)] == [False, True, False]
    assert got[0, 0]["windows"] == len(QUESTION.split()) - 12 and got[0, 0]["first_word"] == 41
    # Two different numbers for one of the question's: only windows that hold one of them are consistent.
    assert 0 < got[2, 0]["windows"] < got[1, 0]["windows"]
    left = drop_leaking_documents(spark, make_docs(texts).selectExpr("*", "1 as window"), benchmark)
    assert sorted(r["doc_id"] for r in left.collect()) == [3, 4, 5, 7, 8, 10]
    assert left.columns[-1] == "window"


def test_copies_in_another_letter_case(spark, make_docs):
    texts = [f"{FILLER} {QUESTION.lower()}", QUESTION.upper(), "ÉMILE ASKS HOW FAR LYON IS"]
    benchmark = spark.createDataFrame([(0, QUESTION), (1, "Émile asks how far Lyon is")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in find_benchmark_leaks(spark, make_docs(texts), benchmark).collect()}
    assert sorted(got) == [(0, 0), (1, 0), (2, 1)]
    assert [got[k, 0]["windows"] for k in (0, 1)] == [len(QUESTION.split()) - 12] * 2
    assert got[0, 0]["first_word"] == 40 and not any(r["changed"] for r in got.values())


def test_values_that_become_equal_and_longer_names(spark, make_docs):
    question = "Tom has 3 apples and eats 4 pears before lunch"
    texts = [question.replace("3", "5").replace("4", "5"), question.replace("Tom", "Mary Ann"), "Eva likes green tea"]
    benchmark = spark.createDataFrame([(0, question), (1, "Mary Jones likes green tea")], "item_id long, text string")
    got = find_benchmark_leaks(spark, make_docs(texts), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["changed"]) for r in got) == [(0, 0, True), (1, 0, True), (2, 1, True)]


def test_empty_tables(spark, make_docs):
    docs, benchmark = make_docs(["a b c d e f g"]), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert find_benchmark_leaks(spark, docs.where("false"), benchmark).count() == 0
    assert find_benchmark_leaks(spark, docs, benchmark.where("false")).count() == 0

"""Benchmark questions, verbatim and with changed values, found in made-up documents."""

from ledgerline.llm.decontamination import find_leaks

QUESTION = ("A train leaves the old station of Lisbon at 9 with 120 people on board and travels 80 km towards Porto. "
            "How many people of Lisbon are still on board after 80 km?")
CHANGED = QUESTION.replace("Lisbon", "Madrid").replace("120", "77").replace("80 km", "45 miles")
INCONSISTENT = QUESTION.replace("of Lisbon at", "of Madrid at").replace("after 80", "after 31")
FILLER = "nothing in these words says anything about that matter at all , really . " * 30
SCHEMA = "doc_id long, text string, share int"


def leaks(spark, texts, items):
    frame = spark.createDataFrame([(i, t, 1) for i, t in texts], SCHEMA)
    bench = spark.createDataFrame(items, "item_id long, text string")
    return sorted(tuple(r) for r in find_leaks(frame, bench).collect())


def test_verbatim_changed_and_clean(spark):
    texts = [(1, FILLER + QUESTION + " " + FILLER), (2, CHANGED), (3, FILLER), (4, QUESTION.upper()), (5, None),
             (6, ""), (7, " ".join(QUESTION.split()[:12]) + FILLER), (8, FILLER + QUESTION), (8, FILLER + QUESTION),
             (9, " ".join(str(n) for n in range(500))), (10, QUESTION + " " + CHANGED)]
    found = leaks(spark, texts, [(1, QUESTION), (2, None), (3, "short"), (4, " ".join(map(str, range(40))))])
    assert {(d, i): v for d, i, _, v in found} == {
        (1, 1): True, (2, 1): False, (4, 1): True, (8, 1): True, (9, 4): True, (10, 1): False}
    assert all(share >= 0.5 for _, _, share, _ in found)


def test_copies_in_any_case(spark):
    accented = QUESTION.replace("old", "déjà vu")
    texts = [(1, accented.lower()), (2, accented.upper()), (3, accented.title()),
             (4, accented.upper().replace("120", "77")), (5, INCONSISTENT.upper())]
    assert [(d, share, v) for d, _, share, v in leaks(spark, texts, [(1, accented)])] == [
        (1, 1.0, True), (2, 1.0, True), (3, 1.0, True), (4, 1.0, False)]


def test_short_and_wordless_questions_are_found_word_for_word(spark):
    numbers = " ".join(map(str, range(40)))
    items = [(1, "What is the boiling point of water?"), (2, "Who wrote Hamlet, and when?"), (3, "of water"), (4, numbers)]
    texts = [(1, FILLER + "what is the Boiling Point of water ? " + FILLER), (2, "(WHO WROTE HAMLET, AND WHEN)"),
             (3, "What is the boiling point of iron? Who wrote Faust, and when?"), (4, "so: " + numbers + " end"),
             (5, " ".join(map(str, range(40, 80)))), (6, None)]
    assert [(d, i, v) for d, i, _, v in leaks(spark, texts, items)] == [(1, 1, True), (2, 2, True), (4, 4, True)]


def test_only_words_after_a_number_are_units(spark):
    question = "Name the two people in a t shirt who sat in the second row that day"
    texts = [(1, question), (2, question.replace("second", "minute").replace(" in ", " t ").replace("day", "year"))]
    assert [(d, v) for d, _, _, v in leaks(spark, texts, [(1, question)])] == [(1, True)]


def test_values_must_correspond(spark):
    assert leaks(spark, [(1, INCONSISTENT)], [(1, QUESTION)]) == []


def test_empty_tables(spark):
    assert leaks(spark, [], [(1, QUESTION)]) == []
    assert leaks(spark, [(1, QUESTION)], []) == []

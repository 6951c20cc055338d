"""Groups whose members aren't all alike."""

from reviewlens.llm.near_dedup import near_duplicates


def test_chains_are_followed_past_the_hub(spark):
    """Neighbours in a chain share over 80% of their shingles, texts further apart less."""
    words = [f"w{i}" for i in range(700)]
    places = [7, 2, 9, 0, 5, 11, 3, 8, 1, 10, 6, 4]
    chain = [(i + 10, " ".join(words[40 * p : 40 * p + 400])) for i, p in enumerate(places)]
    other = [(i + 50, " ".join(f"x{j}" for j in range(300 * i, 300 * i + 200))) for i in range(3)]
    got = near_duplicates(spark.createDataFrame(chain + other, "doc_id bigint, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: 10 if i < 50 else i for i, _ in chain + other}

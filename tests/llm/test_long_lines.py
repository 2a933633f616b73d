"""Lines and words that a plain polynomial hash cannot tell apart."""

from starmart.llm import quality_rules
from tests.llm import brute_force


def test_thue_morse_lines_differ(spark):
    # Each letter by the parity of its place's bits: hashes of such strings and their inverses agree modulo 2**64.
    bits = [i.bit_count() % 2 for i in range(4096)]
    one, other = ("".join("ab"[b ^ flip] for b in bits) for flip in (0, 1))
    texts = [f"{one}\n{other}", f"{one}\n{other}\n{one}", f"x y {one} x y {other}", f"x y {one} x y {one}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "'host' AS source")
    for row in quality_rules.document_verdicts(docs).collect():
        assert tuple(row[m] for m in quality_rules.MEASURES) == brute_force.measures(texts[row.doc_id])
    assert brute_force.measures(texts[0]) != brute_force.measures(f"{one}\n{one}")

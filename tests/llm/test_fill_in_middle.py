"""Rearranged texts against cutting each one by hand, and back again."""

import re
from hashlib import sha256

import pytest

from hubrisk.llm import fill_in_middle as module
from hubrisk.llm.fill_in_middle import fill_in_middle, original_text

TEXTS = [
    None, "", "\n", "one line", "a\nb\nc", "a\nb\nc\n", "\n\n\n", "é\r\n\n ü\x0b\n𝄞", "holds <M> itself", "line\n" * 5000, "a\nb\nc", "x\n<p>\ny\n",
    *("\n".join(f"line {i} of {n}" for i in range(n)) for n in range(2, 40)),
]


def by_hand(doc_id, text, percent=100):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = [int(sha256(f"7:{doc_id}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return text, "plain", len(units), None, None
    if h[3] % 100 < 50:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(units), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(units), len(prefix), len(middle)


@pytest.mark.parametrize("slice_bytes", [module.SLICE_BYTES, 50])
def test_same_as_cutting_by_hand(spark, slice_bytes, monkeypatch):
    monkeypatch.setattr(module, "SLICE_BYTES", slice_bytes)
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(TEXTS)], "doc_id long, text string, form string")
    for percent in (100, 40):
        found = fill_in_middle(docs, percent=percent)
        assert {row["doc_id"]: tuple(row["fim"]) for row in found.collect()} == {i: by_hand(i, text, percent) for i, text in enumerate(TEXTS)}
        back = found.select("text", original_text(found["fim.text"], found["fim.form"]).alias("back")).collect()
        assert all(row["back"] == (row["text"] or "") for row in back)


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a\nb"), (None, "a\nb")], "doc_id long, text string")
    assert {tuple(row["fim"]) for row in fill_in_middle(docs).collect()} == {by_hand("", "a\nb")}
    assert fill_in_middle(docs.limit(0)).count() == 0

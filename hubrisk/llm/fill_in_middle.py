"""Rearrange texts so that a model learns to fill in what is missing between two parts.

A text is cut into three parts at line ends: prefix, middle and suffix. The
middle moves to the end, behind markers that tell the parts apart, in one of
two orders. All of it works on whole Arrow batches: the lines of all texts lie
in one flat array beside the number of the text they come from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
#: Texts are worked on in slices of about so many bytes, however many rows a batch holds.
SLICE_BYTES = 16 << 20
REARRANGED = (
    StructType()
    .add("text", StringType())
    .add("form", StringType())
    .add("n_lines", LongType())
    .add("prefix_chars", LongType())
    .add("middle_chars", LongType())
)


def rearrange(text: pa.Array, first: pa.Array, second: pa.Array, form: pa.Array) -> pa.StructArray:
    """Cut every text at two lines and put the parts in the order that ``form`` names.

    ``first`` and ``second`` are any numbers from 0; their remainders by the
    number of lines plus one are the cuts.
    """
    pieces = pc.split_pattern(text, "\n")
    lines, owner = pc.list_flatten(pieces), pc.list_parent_indices(pieces).to_numpy()
    sizes = pc.list_value_length(pieces).to_numpy()
    ordinal = np.arange(len(lines)) - (np.cumsum(sizes) - sizes)[owner]
    last = ordinal == sizes[owner] - 1
    lines = pc.binary_join_element_wise(lines, pc.if_else(pa.array(last), "", "\n"), "")
    open_end = pc.equal(pc.binary_length(lines), 0).to_numpy(zero_copy_only=False)  # behind the last line end there is no line
    n = sizes - np.bincount(owner[open_end], minlength=len(text))
    cuts = np.stack([first.to_numpy() % (n + 1), second.to_numpy() % (n + 1)])
    low, high = cuts.min(axis=0)[owner], cuts.max(axis=0)[owner]

    def part(chosen: np.ndarray) -> pa.Array:
        ends = np.cumsum(np.bincount(owner[chosen], minlength=len(text)))
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), lines.filter(pa.array(chosen)))
        return pc.binary_join(lists, "")

    prefix, middle, suffix = part(ordinal < low), part((ordinal >= low) & (ordinal < high)), part(ordinal >= high)
    plain = pc.equal(form, PLAIN)
    psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    none = pa.scalar(None, pa.int64())
    return pa.StructArray.from_arrays(
        [
            pc.if_else(plain, text, pc.if_else(pc.equal(form, PSM), psm, spm)),
            form,
            pa.array(n, pa.int64()),
            pc.if_else(plain, none, pc.utf8_length(prefix).cast(pa.int64())),
            pc.if_else(plain, none, pc.utf8_length(middle).cast(pa.int64())),
        ],
        names=REARRANGED.names,
    )


@F.arrow_udf(REARRANGED)
def _rearranged(text: pa.Array, first: pa.Array, second: pa.Array, form: pa.Array) -> pa.Array:
    sizes = np.cumsum(pc.binary_length(text).to_numpy())
    starts = np.flatnonzero(np.diff(sizes // SLICE_BYTES, prepend=-1)) if len(text) else [0]
    columns = (text, first, second, form)
    done = [
        rearrange(*(column.slice(start, end - start) for column in columns))
        for start, end in zip(starts, [*starts[1:], len(text)], strict=True)
    ]
    return pa.concat_arrays(done)


def fill_in_middle(
    docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50, doc_id: str = "doc_id", text: str = "text", out: str = "fim"
) -> DataFrame:
    """Add ``out`` to every document: the rearranged ``text``, its ``form``, ``n_lines``, ``prefix_chars`` and ``middle_chars``.

    ``percent`` of the documents are rearranged, ``spm_percent`` of them with
    the suffix first. Cuts and form follow from ``seed`` and the id alone, so
    any run gives the same result; rows with one id are cut by the same
    numbers, those without one as if it were empty. Empty and NULL texts, and
    texts that hold a marker, stay as they are (``plain``, an empty text for
    NULL), with NULL as counts of characters. An input column named ``out`` is
    replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE))
    form = (
        F.when((whole == "") | marked | (drawn[2] % 100 >= percent), PLAIN)
        .when(drawn[3] % 100 < spm_percent, SPM)
        .otherwise(PSM)
    )
    return docs.withColumn(out, _rearranged(whole, drawn[0], drawn[1], form))


def original_text(text: Column, form: Column) -> Column:
    """The text as it was before it was rearranged."""
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return F.when(form == PSM, F.concat(parts[1], parts[3], parts[2])).when(form == SPM, F.concat(parts[2], parts[3], parts[1])).otherwise(text)

"""Fingerprints of documents that can be updated and compared without the texts.

A paragraph is hashed to a wide vector, and a document's fingerprint is the sum
of its paragraphs' vectors, modulo a power of two. So the order of paragraphs
doesn't matter, and a paragraph is inserted or deleted by adding or subtracting
its vector.

The vector counts, for each of 120 bits, how often it is set in the hashes of
the paragraph and of its sentences. Over many hashes these counts act as random
projections: the angle between two fingerprints shows how much of their contents
two documents share, also where only parts of their paragraphs are the same.
Four counts of 15 bits are packed into each number, so one addition adds four.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.llm.privacy import let

COUNT_BITS, PACKED = 15, 4
MODULUS_MASK = (1 << COUNT_BITS * PACKED) - 1
LOWEST_BITS = sum(1 << COUNT_BITS * k for k in range(PACKED))
SEEDS = 2  # hashes of each piece, of 60 bits each
SENTENCE_END = r"(?<=[.!?。！？])\s+|\n"


def vector(text: Column) -> Column:
    """Fingerprint of a text as array<long>: the number of hashed pieces, then the packed counts.

    Paragraphs end at ``\\n``. A null or empty text is one empty paragraph.
    """
    body = F.coalesce(text, F.lit(""))
    pieces = F.concat(F.split(body, "\n"), F.split(body, SENTENCE_END))

    def counts(hashes: Column) -> Column:
        of_bit = lambda bit: F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: (
            total + F.shiftrightunsigned(h, bit).bitwiseAND(F.lit(LOWEST_BITS))).bitwiseAND(F.lit(MODULUS_MASK)))
        return F.array(*[of_bit(bit) for bit in range(COUNT_BITS)])

    def hashes(parts: Column, seed: int) -> Column:
        return F.transform(parts, lambda p: F.xxhash64(F.lit(seed), p))

    return let(pieces, lambda parts: F.concat(F.array(F.size(parts).cast("long")), *[let(hashes(parts, seed), counts) for seed in range(SEEDS)]))


def added(left: Column, right: Column) -> Column:
    """Fingerprint of two documents' paragraphs together."""
    return F.zip_with(left, right, lambda a, b: (a + b).bitwiseAND(F.lit(MODULUS_MASK)))


def removed(left: Column, right: Column) -> Column:
    """Fingerprint of ``left`` without the paragraphs of ``right``, all of which it must hold."""
    return F.zip_with(left, right, lambda a, b: (a - b).bitwiseAND(F.lit(MODULUS_MASK)))


def spelled(fingerprint: Column) -> Column:
    """The fingerprint as text, 15 hexadecimal digits for each number."""
    return F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.hex(v), COUNT_BITS * PACKED // 4, "0")), "")


def _balances(fingerprint: Column) -> Column:
    """For each bit, by how much set ones outweigh unset ones."""
    half = 1 << COUNT_BITS
    place = lambda k: F.transform(F.slice(fingerprint, 2, SEEDS * COUNT_BITS), lambda v: F.shiftrightunsigned(v, COUNT_BITS * k).bitwiseAND(F.lit(half - 1)))
    shift = half - F.get(fingerprint, F.lit(0))
    return F.transform(F.concat(*map(place, range(PACKED))), lambda n: F.pmod(2 * n + shift, F.lit(2 * half)) - half)


def likeness(left: Column, right: Column) -> Column:
    """Cosine of the contents behind two fingerprints, 0 to 1; equal fingerprints give 1.

    It is an estimate with a standard error of about 0.09 for unlike documents.
    """
    product = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("long"), lambda t, v: t + v).cast("double")
    cosine = let(_balances(left), lambda a: let(_balances(right), lambda b: (
        product(a, b) / F.nullif(F.sqrt(product(a, a) * product(b, b)), F.lit(0.0)))))
    return F.when(left == right, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(cosine, F.lit(0.0)))))

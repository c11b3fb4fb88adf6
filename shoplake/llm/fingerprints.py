"""Merkle trees of texts, in column expressions only.

The leaves are the hashes of clauses.  The clauses of a line hash to its
paragraph, paragraphs to a section, and sections to the root.  A section ends
after a paragraph whose hash is divisible by four, so that an edit changes the
sections near it and leaves the others.  Equal roots mean equal texts; where
roots differ, the branches that differ show where the edit is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space after a punctuation mark ends a clause.
CLAUSE_END = r"(?<=[.,;:!?|]) "


def tree(text: Column) -> Column:
    """``root`` (string), and ``sections``, ``paragraphs`` and ``clauses``
    (arrays of hashes, in order) of a text.  Null counts as an empty text."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    clauses = F.transform(lines, lambda line: F.transform(F.split(line, CLAUSE_END), lambda c: F.xxhash64(c)))
    level = F.transform(F.array(clauses), lambda found: F.struct(
        F.transform(found, lambda own: F.xxhash64(own)).alias("paragraphs"), F.flatten(found).alias("clauses")))
    marked = lambda found: F.array_join(F.transform(found, lambda h: F.concat(
        h.cast("string"), F.when(h % 4 == 0, F.lit("/")).otherwise(F.lit(" ")))), "")
    level = F.transform(level, lambda t: F.struct(
        F.transform(F.split(marked(t.paragraphs), "/"), lambda own: F.xxhash64(own)).alias("sections"),
        t.paragraphs.alias("paragraphs"), t.clauses.alias("clauses")))
    return F.transform(level, lambda t: F.struct(
        F.sha2(F.array_join(t.sections.cast("array<string>"), " "), 256).alias("root"),
        t.sections.alias("sections"), t.paragraphs.alias("paragraphs"), t.clauses.alias("clauses")))[0]


def fingerprint(tree_: Column) -> Column:
    """The tree's root and sections as text: equal for equal texts only."""
    sections = F.transform(tree_["sections"], lambda h: F.lower(F.hex(h)))
    return F.concat(tree_["root"], F.lit(":"), F.array_join(sections, "."))


def likeness(a: Column, b: Column) -> Column:
    """The share of nodes that two trees have in common, from 0 to 1; 1 only if
    their roots are equal."""
    nodes = lambda t: F.array_distinct(F.concat(t["sections"], t["paragraphs"], t["clauses"]))
    shared = F.transform(F.array(F.struct(nodes(a).alias("a"), nodes(b).alias("b"))), lambda n: (
        2.0 * F.size(F.array_intersect(n.a, n.b)) / (F.size(n.a) + F.size(n.b) + 2)))[0]
    return F.when(a["root"] == b["root"], F.lit(1.0)).otherwise(shared)


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Positions, from 0, of the paragraphs of ``b`` that ``a`` doesn't have."""
    numbered = F.transform(b["paragraphs"], lambda h, i: F.when(~F.array_contains(a["paragraphs"], h), i))
    return F.array_compact(numbered)

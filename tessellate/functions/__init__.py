"""Column-level helpers: number parsing, rounding, safe division, seeded randomness
and text splitting. All are built from Spark's own expressions, so they stay inside
whole-stage code generation."""
from tessellate.functions.randomness import seeded_uniform, seeded_bucket
from tessellate.functions.text import parse_whole_number, split_first, split_from_right

__all__ = [
    "parse_whole_number",
    "seeded_uniform", "seeded_bucket", "split_first", "split_from_right",
]

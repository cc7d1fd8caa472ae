"""Column expressions shared by the operators."""

from reelrank.functions.draws import draw, hash32
from reelrank.functions.parse import ascii_trim, parse_rating, parse_user_id, rating_in_range

__all__ = ["ascii_trim", "draw", "hash32", "parse_rating", "parse_user_id", "rating_in_range"]

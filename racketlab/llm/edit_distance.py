"""Banded bit-parallel edit distance as a column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from racketlab.llm.corpus import let


def banded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, capped at ``max_edits + 1``, or null if either input is null.

    Only the ``2 * max_edits + 1`` central diagonals of the distance matrix can hold values up to ``max_edits``. For
    each matrix column, this band is stored as one bit vector per edit count, whose set bits mark the cells within that
    many edits (Wu and Manber, 1992). Each character updates a whole vector with a few shifts.
    """
    if not 0 <= max_edits <= 31:
        raise ValueError(
            "the band must fit 64 bits, so max_edits must lie between 0 and 31"
        )

    def split_suffixes(prefix_len: Column) -> Column:
        # A sentinel character replaces the common prefix and prevents an empty suffix from splitting into [""].
        suffixes = (
            F.split(F.concat(F.lit("^"), F.substr(text, prefix_len + 1)), "")
            for text in (left, right)
        )
        return F.array(*suffixes)

    suffixes = let(common_prefix_length(left, right), split_suffixes)
    distance = let(
        suffixes, lambda pair: _compute_banded_distance(pair[0], pair[1], max_edits)
    )
    return F.when(left.isNotNull() & right.isNotNull(), distance)


def common_prefix_length(left: Column, right: Column) -> Column:
    """Find the length of the longest common prefix of two strings using binary search."""

    def extend_prefix(prefix_len: Column, exponent: Column) -> Column:
        candidate_len = prefix_len + F.pow(2, exponent).cast("int")
        return F.when(
            F.left(left, candidate_len) == F.left(right, candidate_len), candidate_len
        ).otherwise(prefix_len)

    exponents = F.sequence(F.log2(F.octet_length(left) + 1).cast("int"), F.lit(0))
    return F.when(left == right, F.length(left)).otherwise(
        F.aggregate(exponents, F.lit(0), extend_prefix)
    )


def _compute_banded_distance(pattern: Column, text: Column, max_edits: int) -> Column:
    """Compute the banded edit distance between two character arrays.

    Bit ``max_edits + d`` of a state vector represents the cell whose pattern position is its text position plus ``d``.
    """

    def build_match_mask(position: Column) -> Column:
        diagonals = range(-max_edits, max_edits + 1)
        matches = (
            F.get(pattern, position + diagonal) == F.get(text, position)
            for diagonal in diagonals
        )
        return sum(
            F.when(is_match, 1 << bit).otherwise(0).cast("bigint")
            for bit, is_match in enumerate(matches)
        )

    def advance_state(state: Column, match_mask: Column) -> Column:
        next_state = [state[0].bitwiseAND(match_mask)]
        for edits in range(1, max_edits + 1):
            substitution = state[edits - 1]
            insertion = F.shiftright(substitution, 1)
            deletion = F.shiftleft(next_state[-1], 1)
            edit_mask = substitution.bitwiseOR(insertion).bitwiseOR(deletion)
            next_state.append(state[edits].bitwiseAND(match_mask).bitwiseOR(edit_mask))
        return F.array(*next_state)

    def consume_char(state: Column, position: Column) -> Column:
        next_state = let(
            build_match_mask(position),
            lambda match_mask: advance_state(state, match_mask),
        )
        return F.when(state[max_edits] == 0, state).otherwise(next_state)

    def extract_distance(state: Column) -> Column:
        length_diff = F.size(pattern) - F.size(text)
        distance = F.size(
            F.filter(state, lambda bits: F.getbit(bits, length_diff + max_edits) == 0)
        )
        return F.when(F.abs(length_diff) <= max_edits, distance).otherwise(
            max_edits + 1
        )

    initial_state = F.lit(
        [((2 << edits) - 1) << max_edits for edits in range(max_edits + 1)]
    ).cast("array<bigint>")
    return F.aggregate(
        F.sequence(F.lit(0), F.size(text) - 1),
        initial_state,
        consume_char,
        extract_distance,
    )

"""Patience diff: align two sequences on the items that are rare in both."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence

Match = tuple[int, int]


def align(
    left_items: Sequence[Hashable], right_items: Sequence[Hashable]
) -> list[Match]:
    """Return index pairs of equal items, increasing on both sides. Non-empty if any item is shared.

    The common prefix and suffix are matched first. Between them, the longest increasing subsequence
    of anchors is matched, and the remaining gaps are aligned in the same way.
    """
    matches: list[Match] = []
    gaps = [(range(len(left_items)), range(len(right_items)))]
    while gaps:
        left, right = gaps.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while left and right and left_items[left[end]] == right_items[right[end]]:
                matches.append((left[end], right[end]))
                left, right = left[rest], right[rest]
        anchors = _longest_increasing_subsequence(
            _find_anchors(
                _index_positions(left_items, left), _index_positions(right_items, right)
            )
        )
        if anchors:
            matches += anchors
            bounds = [
                (left.start - 1, right.start - 1),
                *anchors,
                (left.stop, right.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(bounds, bounds[1:])
            ]
    return sorted(matches)


def _index_positions(
    items: Sequence[Hashable], span: range
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for position in span:
        positions[items[position]].append(position)
    return positions


def _find_anchors(
    left: dict[Hashable, list[int]], right: dict[Hashable, list[int]]
) -> list[Match]:
    """Return sorted index pairs of items unique on each side, falling back to the rarest items."""
    counts = {
        item: len(left[item]) + len(right[item]) for item in left.keys() & right.keys()
    }
    min_count = min(counts.values(), default=0)
    rarest_items = (item for item, count in counts.items() if count == min_count)
    return sorted(
        pair for item in rarest_items for pair in zip(left[item], right[item])
    )


def _longest_increasing_subsequence(anchors: list[Match]) -> list[Match]:
    """Find the longest increasing subsequence of anchors by patience sorting with back-pointers."""
    pile_tops: list[Match] = []
    predecessors: dict[Match, Match | None] = {}
    for anchor in anchors:
        pile = bisect_left(pile_tops, anchor[1], key=lambda top: top[1])
        predecessors[anchor] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [anchor]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]

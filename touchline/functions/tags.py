"""Tag predicates over the ``tags`` array of an event.

Events carry qualifiers as ``array<struct<id:int>>`` in provider order.  The
array may be null, empty, hold null elements or repeat an id.  A null array
counts as empty and a repeated id counts once, so every predicate here is a
non-null boolean.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tag ids the metrics test for.
GOAL = 101
OWN_GOAL = 102
KEY_PASS = 302
DUEL_NEUTRAL = 702
DUEL_WON = 703
ACCURATE = 1801
INACCURATE = 1802

# Event type codes the metrics test for.
DUEL = 1
FOUL = 2
FREE_KICK = 3
PASS = 8
SHOT = 10

# Sub-event code of a penalty kick.
PENALTY = 35


def tag_ids(tags: Column) -> Column:
    """The ids of a tags array, in order; null or missing tags give []."""
    return F.coalesce(F.transform(tags, lambda t: t["id"]), F.array().cast("array<int>"))


def has_tag(ids: Column, tag: int) -> Column:
    """True when the id list holds ``tag``; never null."""
    return F.coalesce(F.array_contains(ids, F.lit(tag)), F.lit(False))


def first_tag_is(ids: Column, tag: int) -> Column:
    """True when the first id of the list is ``tag``; never null."""
    return F.coalesce(F.get(ids, 0) == F.lit(tag), F.lit(False))

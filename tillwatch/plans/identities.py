"""Link users through shared phone numbers, similar emails or common agents.

Placeholder contact details are not filtered out and create links like any other value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    zeroifnull,
)

from tillwatch.functions.payments import failed
from tillwatch.operators.components import with_component
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.propagation import propagate
from tillwatch.operators.similarity import one_edit_pairs
from tillwatch.scratch import checkpoint

_PHONE_COLUMN = "phone_number"


def shared_phones(transactions: DataFrame) -> DataFrame:
    """Return usage statistics for phone numbers shared by multiple users."""
    usage = transactions.groupBy(_PHONE_COLUMN).agg(
        count_distinct("email").alias("email_count"),
        count_distinct("agent_name").alias("agent_count"),
        count("*").alias("transaction_count"),
        count_if(failed()).alias("failed_count"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )
    return usage.where(col("email_count") > 1)


def find_similar_emails(transactions: DataFrame) -> DataFrame:
    """Find email pairs at edit distance 1 that share at least one phone number, with their shared phone count."""
    contacts = _get_distinct_contacts(transactions)
    shared_numbers = _get_phone_holders(contacts).where("shared").select(_PHONE_COLUMN)
    candidates = lookup_join(contacts, shared_numbers, [_PHONE_COLUMN], "left_semi")
    pairs = one_edit_pairs(
        candidates.withColumnsRenamed({_PHONE_COLUMN: "group", "email": "text"})
    )
    return pairs.groupBy("a", "b").count().toDF("email_a", "email_b", "shared_phones")


def find_identity_rings(transactions: DataFrame) -> DataFrame:
    """Assign each user to a ring: a connected component of users linked by shared phone numbers.

    Each ring is identified by its lexicographically smallest email.
    """
    contacts = _get_distinct_contacts(transactions)
    holders = checkpoint(_get_phone_holders(contacts))
    # Link each phone's users to its holder, which needs one edge per user instead of one per pair.
    edges = (
        lookup_join(contacts, holders.where("shared"), [_PHONE_COLUMN])
        .select("email", "holder")
        .toDF("a", "b")
    )

    # Attribute each phone only to its holder to avoid double counting when summing over a ring.
    phone_counts = holders.select(col("holder").alias("email"), lit(1).alias("phones"))
    users = (
        phone_counts.union(contacts.select("email", lit(0)))
        .groupBy("email")
        .agg(F.sum("phones").alias("phones"))
    )
    members = with_component(users, "email", edges)
    ring_stats = members.groupBy("component").agg(
        F.min("email").alias("ring_id"),
        count("*").alias("ring_emails"),
        F.sum("phones").alias("ring_phones"),
    )
    return lookup_join(members, ring_stats, ["component"]).drop("phones", "component")


def propagate_risk(
    transactions: DataFrame,
    reviews: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Propagate `risk` scores from users with confirmed fraud through their phones and agents to other users."""

    def build_node(node_type: str, column: str) -> Column:
        return struct(lit(node_type).alias("node_type"), col(column).alias("node"))

    fraud_ids = reviews.where("is_fraud").select("transaction_id").distinct()
    fraud_transactions = lookup_join(
        transactions.select("transaction_id", "email"),
        fraud_ids,
        ["transaction_id"],
        "left_semi",
    )
    seeds = fraud_transactions.select("email", lit(1.0).alias("seed")).distinct()

    neighbours = explode(
        array(build_node("phone", _PHONE_COLUMN), build_node("agent", "agent_name"))
    )
    links = (
        transactions.select("email", neighbours.alias("right"))
        .where(col("right.node").isNotNull())
        .distinct()
    )
    edges = lookup_join(links, seeds, ["email"], "left").select(
        build_node("email", "email").alias("left"),
        "right",
        zeroifnull("seed").alias("seed"),
    )
    return propagate(edges, iterations, damping).select(
        "node.*", col("score").alias("risk")
    )


def _get_distinct_contacts(transactions: DataFrame) -> DataFrame:
    return checkpoint(transactions.select("email", _PHONE_COLUMN).distinct())


def _get_phone_holders(contacts: DataFrame) -> DataFrame:
    """Return each phone number's `holder` (its lexicographically smallest email) and whether it is `shared`."""
    return contacts.groupBy(_PHONE_COLUMN).agg(
        F.min("email").alias("holder"), (count("*") > 1).alias("shared")
    )

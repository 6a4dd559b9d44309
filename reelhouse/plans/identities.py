"""Which source ids and e-mail addresses belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank, trim_spaces
from ..operators.components import components

#: Prefixes keep an address and an id with the same text apart; addresses sort first.
KINDS = {"e": "email", "u": "user_id"}


def resolve_user_identities(registrations: DataFrame) -> DataFrame:
    """One row per identifier with its person: identifiers that any chain of registrations links.

    A person is named by their smallest e-mail address. Rows without an id or an
    address link nothing and are left out.
    """
    email, user = F.lower(trim_spaces("email")), F.col("user_id")
    links = (registrations.where(~is_blank("email") & ~is_blank("user_id"))
             .select(F.concat(F.lit("u"), user).alias("a"), F.concat(F.lit("e"), email).alias("b")).distinct())
    found = components(links).select(F.left("node", F.lit(1)).alias("kind"), F.expr("substring(node, 2)").alias("identifier"),
                                     F.expr("substring(component, 2)").alias("person_email"))
    sizes = found.groupBy("person_email").agg(F.count_if(F.col("kind") == "e").alias("person_emails"),
                                              F.count_if(F.col("kind") == "u").alias("person_user_ids"))
    kind = F.when(F.col("kind") == "e", KINDS["e"]).otherwise(KINDS["u"])
    return found.join(sizes, "person_email").select(kind.alias("identifier_type"), "identifier", "person_email", "person_emails", "person_user_ids")

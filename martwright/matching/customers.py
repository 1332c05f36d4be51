"""Customer identity resolution: cluster the emails that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, when

from martwright.functions.parsing import all_values_present
from martwright.functions.text import normalize_text
from martwright.model.retail import SOURCE_BY_NAME
from martwright.operators.components import connected_groups
from martwright.sources.catalog import read_staging

_PERSON_MATCH_COLUMNS = (
    "customer_first_name",
    "customer_last_name",
    "customer_postal_code",
)


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every staged email containing an @ to a cluster, identified by its minimum email.

    Two emails are linked if they differ only in case and surrounding spaces, or if they share the
    same full name and postal code. Clusters are the connected components of these links.
    """
    email_key = array(normalize_text("customer_email"))
    person_key = when(
        all_values_present(SOURCE_BY_NAME[name] for name in _PERSON_MATCH_COLUMNS),
        array(*_PERSON_MATCH_COLUMNS),
    )
    match_keys_df = (
        read_staging(spark, folder)
        .filter(col("customer_email").contains("@"))
        .select("customer_email", *_PERSON_MATCH_COLUMNS)
        .distinct()
        .select("customer_email", explode(array(email_key, person_key)))
        .toDF("node", "key")
    )
    return connected_groups(match_keys_df).toDF(
        "email", "cluster_email", "cluster_size"
    )

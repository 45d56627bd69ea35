"""Loading of the raw extracts and the cleaned inputs most jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorelake.operators import cleaning, panel
from scorelake.session import ship_package
from scorelake.sources.readers import read_raw


class Panel:
    """Lazily read raw tables of one folder and their cleaned forms."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        ship_package(spark)

    def raw(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.root, table)

    # Cleaned tables.
    def flags(self) -> DataFrame:
        return self.raw("subscription_flags")

    def spine(self) -> DataFrame:
        return panel.spine(self.raw("subscription_flags"))

    def profiles(self) -> DataFrame:
        return cleaning.clean_profiles(self.raw("customer_profiles"))

    def contracts(self) -> DataFrame:
        return cleaning.clean_contracts(self.raw("credit_contracts"))

    def contacts(self) -> DataFrame:
        return cleaning.clean_contacts(self.raw("marketing_contacts"))

    def service(self) -> DataFrame:
        return cleaning.clean_tickets(self.raw("service_requests"))

    def complaints(self) -> DataFrame:
        return cleaning.clean_tickets(self.raw("complaint_tickets"))

    def inquiries(self) -> DataFrame:
        return cleaning.clean_tickets(self.raw("info_requests"))

    def ever_labels(self) -> DataFrame:
        return panel.ever_labels(self.raw("subscription_flags"))

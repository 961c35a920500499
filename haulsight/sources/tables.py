"""Input tables and their declared schemas. All timestamps are UTC."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from haulsight.sources.formats import read_files, read_files_permissive


@dataclass(frozen=True)
class Table:
    """An input table, stored as ``<name>.parquet`` in a data folder.

    A CSV or JSON record with no value for a ``required`` column is considered corrupt.
    """

    name: str
    schema: str
    required: tuple[str, ...] = ()

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Load the table from ``data_dir``."""
        return self.read(spark, self.path(data_dir))

    def read(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read the files at ``path`` using the table's schema."""
        return read_files(spark, path, self.schema, file_format)

    def receive(
        self, spark: SparkSession, path: str, file_format: str, splittable: bool = False
    ) -> DataFrame:
        """Like ``read``, but flag corrupt records instead of failing."""
        return read_files_permissive(
            spark, path, self.schema, file_format, self.required, splittable
        )


# The daily shipment feed with unparsed values. line_id is unique and gives the arrival order.
RAW_SHIPMENTS = Table(
    "raw_shipments",
    "line_id bigint, feed_date date, shipment_id string, carrier string, status string, "
    "carrier_email string, origin string, destination string, est_delivery string, "
    "delay_days string, cost_usd string",
    required=("line_id", "feed_date"),
)

# CSV files uploaded by offices, one whole file per row.
SHIPMENT_UPLOADS = Table(
    "shipment_uploads",
    "upload_id bigint, uploaded_at timestamp_ntz, file_name string, content string",
    required=("upload_id", "uploaded_at", "file_name"),
)

# JSON pages of the carrier platform's export. Rows with the same page_id are duplicates.
CARRIER_PAGES = Table(
    "carrier_pages",
    "page_id bigint, fetched_at timestamp_ntz, payload string",
    required=("page_id", "fetched_at"),
)

# JSON responses from the weather service. Rows with the same fetch_id are duplicates.
WEATHER_PAYLOADS = Table(
    "weather_payloads",
    "fetch_id bigint, query_city string, fetched_at timestamp_ntz, payload string",
    required=("fetch_id", "query_city", "fetched_at"),
)

# The cities on the weather dashboard, one per slot.
HUB_CITIES = Table("hub_cities", "slot bigint, city string")

# The carriers that the registry accepts, one per code.
CARRIERS = Table("carriers", "code string, name string, sla_days bigint")

# Registered shipments, one per shipment_id.
SHIPMENT_REGISTRY = Table(
    "shipment_registry",
    "shipment_id string, carrier string, status string, origin string, destination string, "
    "cost_usd double, created_at timestamp_ntz",
)

# Shipment registration requests, processed in request_id order.
# Rows with the same request_id are duplicates.
CREATE_REQUESTS = Table(
    "create_requests",
    "request_id bigint, received_at timestamp_ntz, shipment_id string, carrier string, "
    "origin string, destination string, cost_usd double",
    required=("request_id", "received_at"),
)

# Logged 'get' and 'list' calls to the registry, one per call_id.
REGISTRY_CALLS = Table(
    "registry_calls",
    "call_id bigint, received_at timestamp_ntz, kind string, shipment_id string, "
    "status string, carrier string",
)

# Vendor responses to status polls. Rows with the same poll_id and source_vendor are duplicates.
VENDOR_ANSWERS = Table(
    "vendor_answers",
    "poll_id bigint, source_vendor string, requested_id string, polled_at timestamp_ntz, "
    "logged_at timestamp_ntz, latency_ms bigint, payload string",
    required=("poll_id", "source_vendor", "requested_id", "polled_at", "logged_at"),
)

# Tracking service request attempts. Rows with the same request_id and attempt are duplicates.
TRACKING_ATTEMPTS = Table(
    "tracking_attempts",
    "request_id bigint, attempt int, caller string, shipment_id string, sent_at timestamp_ntz, "
    "logged_at timestamp_ntz, status_code int, body string",
    required=("request_id", "attempt", "caller", "sent_at", "logged_at", "status_code"),
)

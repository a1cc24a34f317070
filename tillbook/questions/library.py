"""Load the SQL statements and register their shared views and functions.

Each statement is a file `<topic>/<name>.sql` whose first line is a comment stating its business
question. It is plain Spark SQL over the published tables and the definitions in `shared/`, so it
runs unmodified in any session whose current database is the namespace.
"""

from dataclasses import dataclass
from importlib.resources import files

from pyspark.sql import SparkSession

from tillbook.session import checkpoint, map_concurrently
from tillbook.sources.catalog import DEFAULT_NAMESPACE
from tillbook.sources.warehouse import Warehouse

TOPICS = ("quality", "revenue", "customers", "products", "segments", "operations")

# Definitions are listed in dependency order.
FUNCTIONS = ("ratio_of", "percent_of")
ROLLUPS = ("monthly_sales", "product_sales", "customer_sales")
VIEWS = ("sales", "sold_lines", "delivered_parcels", *ROLLUPS, "tile_scores")


@dataclass(frozen=True)
class Question:
    """A business question and the SQL statement that answers it."""

    topic: str
    name: str
    sql: str

    @property
    def title(self) -> str:
        """The statement's qualified name, `<topic>/<name>`."""
        return f"{self.topic}/{self.name}"

    @property
    def wording(self) -> str:
        """The question text, taken from the statement's leading comment."""
        return self.sql.splitlines()[0].removeprefix("-- ")


def load_questions() -> list[Question]:
    """Load all statements, ordered by topic and name."""
    return [
        Question(topic, file.name.removesuffix(".sql"), file.read_text("utf-8"))
        for topic in TOPICS
        for file in sorted(
            (files(__package__) / topic).iterdir(), key=lambda file: file.name
        )
        if file.name.endswith(".sql")
    ]


def topic_script(topic: str) -> str:
    """Concatenate a topic's statements into a single SQL script."""
    statements = (
        question.sql for question in load_questions() if question.topic == topic
    )
    return "\n".join(f"{statement.rstrip()};\n" for statement in statements)


def open_session(
    spark: SparkSession, namespace: str = DEFAULT_NAMESPACE
) -> SparkSession:
    """Create a fresh session with the same configuration and `namespace` as its current database."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.catalog.setCurrentDatabase(namespace)
    return session


def publish_views(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE) -> None:
    """Create the shared functions and views in `namespace`. The views reflect later refreshes."""
    session = open_session(spark, namespace)
    for name in FUNCTIONS:
        session.sql(_read_shared_sql(name))
    for name in VIEWS:
        session.sql(f"CREATE OR REPLACE VIEW {name} AS\n{_read_shared_sql(name)}")


def open_batch_session(
    warehouse: Warehouse, namespace: str = DEFAULT_NAMESPACE
) -> SparkSession:
    """Create a session for running many statements, aggregating the large tables only once.

    Temporary views shadow the published views of the same name.
    """
    session = open_session(warehouse.spark, namespace)
    Warehouse(session, warehouse.folder).read("sold_lines").createTempView("sold_lines")
    map_concurrently(
        session,
        lambda name: checkpoint(session.sql(_read_shared_sql(name))).createTempView(
            name
        ),
        ROLLUPS,
    )
    session.sql(_read_shared_sql("tile_scores")).createTempView("tile_scores")
    return session


def _read_shared_sql(name: str) -> str:
    return (files(__package__) / "shared" / f"{name}.sql").read_text("utf-8")

"""Read and publish warehouse models in a target directory, with one subdirectory per layer."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.descriptions import with_column_descriptions
from tillhouse.models.mart import DIMENSIONS
from tillhouse.models.options import ModelOptions
from tillhouse.models.registry import MODELS, Models, sources_of
from tillhouse.plans.journal import BuildJournal
from tillhouse.sources.raw import Sources
from tillhouse.storage.scratch import new_scratch_path, scratch_scope
from tillhouse.storage.table import Table


class Warehouse(Models):
    """Like :class:`Models`, but dimensions, fact and mart are read from their tables in ``target``.

    Staging models are views, so they always reflect the current sources. Recrawled products and reloaded rates
    are stored in the ``revisions`` layer, and every build applies them on top of the source data.
    """

    def __init__(
        self, sources: Sources, target: str, options: ModelOptions = ModelOptions()
    ):
        super().__init__(sources, options, self._stored_revisions)
        self.target = str(target).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        if name in MODELS and not MODELS[name].is_view:
            return self.table(name).read()
        return super().__getitem__(name)

    def _made_from_order_lines(self) -> set[str]:
        return {"stg_sales_orders"}

    def unknown_lines(self) -> DataFrame:
        return self.unknown_lines_table().read()

    def unknown_lines_table(self) -> Table:
        """Return the unknown-product lines table, stored with the fact so repairs and monitors need not rescan events."""
        return self.table("unknown_product_lines", "facts")

    def mart(self, *dimensions: str) -> DataFrame:
        return self["mart_sales"]

    def table(self, name: str, layer: str | None = None) -> Table:
        """Return a model's table or, given a ``layer`` such as ``quarantine``, any other table."""
        return Table(self.spark, f"{self.target}/{layer or MODELS[name].layer}/{name}")

    def revisions(self, name: str) -> Table:
        """Return the table of revisions applied on top of a model's source data."""
        return self.table(name, "revisions")

    def discard_revisions(self) -> None:
        """Truncate the revision tables so that later builds use only the sources."""
        for name, model in MODELS.items():
            if model.revise and (table := self.revisions(name)).exists():
                table.replace(table.read().limit(0))

    def _stored_revisions(self, name: str) -> DataFrame | None:
        table = self.revisions(name)
        return table.read() if table.exists() else None

    def reading(self, **sources: DataFrame) -> "Warehouse":
        """Return a copy of this warehouse with the given sources overridden."""
        return Warehouse(self.sources.replacing(**sources), self.target, self.options)

    def showing(self, **views: DataFrame) -> "Warehouse":
        """Return a copy of this warehouse with the given staging views overridden."""
        warehouse = self.reading()
        warehouse._planned = self._planned | views
        return warehouse

    def from_sources(self) -> Models:
        """Return the models derived from the current sources and revisions, ignoring published tables."""
        return Models(self.sources, self.options, self._stored_revisions)

    def publish(
        self,
        name: str,
        df: DataFrame,
        label: str = "",
        origin: Models | None = None,
        gathered: bool = False,
    ) -> None:
        """Overwrite a model, including column comments, as a table in its layer's directory or as a view.

        The staging layer is the global temp view database, which ``build_session`` names ``staging``. In this session,
        views also resolve by unqualified name. Pass ``origin`` if ``df`` was derived from another set of models.
        """
        model = MODELS[name]
        df = with_column_descriptions(name, df)
        if model.is_view:
            df.createOrReplaceGlobalTempView(name)
            df.createOrReplaceTempView(name)
            return
        if name == "fact_sales_order":
            self.unknown_lines_table().replace(
                (origin or super()).unknown_lines(), label=label
            )
        self.table(name).replace(
            df,
            day_column=model.day_column,
            cluster_by=model.cluster_by,
            label=label,
            gathered=gathered,
        )

    def rebuild(self, name: str, label: str = "") -> None:
        """Derive a table from its upstream models and publish it."""
        gathered = MODELS[name].derive_by_day is not None
        self.publish(
            name, self.derive(name, gathered=gathered), label, gathered=gathered
        )

    def publish_from_sources(self, name: str) -> None:
        """Publish one model directly from the sources, without reading or writing any other model."""
        self.sources.verify(sources_of(name))
        models = self.from_sources()
        with scratch_scope():
            if name == "fact_sales_order":
                models.share_order_lines(["stg_sales_orders", name])
            self.publish(
                name,
                (
                    models.mart(*DIMENSIONS)
                    if name == "mart_sales"
                    else models.derive(name)
                ),
                origin=models,
            )

    def ensure(self, *names: str) -> None:
        """Publish any of the given tables that do not exist yet."""
        for name in names:
            if not self.table(name).exists():
                self.publish_from_sources(name)

    def save(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a non-model table and read it back."""
        table = self.table(name, layer)
        table.replace(df)
        return table.read()

    def register_views(self) -> None:
        """Register the staging models and all published tables as temp views for ``spark.sql``."""
        for name, model in MODELS.items():
            if model.is_view or self.table(name).exists():
                self[name].createOrReplaceTempView(name)


def open_warehouse(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    options: ModelOptions | None = None,
) -> Warehouse:
    """Open the warehouse in ``target``, or a new one in the shared scratch directory if no target is given.

    ``options`` defaults to the options of the last build, so that later loads follow the same rules.
    """
    if options is None:
        last_build = BuildJournal(spark, target).last_request() if target else None
        options = last_build.options if last_build else ModelOptions()
    return Warehouse(
        Sources(spark, source_dir),
        target or new_scratch_path(spark, "warehouse"),
        options,
    )


def open_models(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> Models:
    """Return the models published in ``target``, or derive them from the sources if no target is given."""
    return (
        open_warehouse(spark, source_dir, target)
        if target
        else Models(Sources(spark, source_dir))
    )

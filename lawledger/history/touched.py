"""Find the history rows referenced by outbox keys without a full scan."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from lawledger.operators.concurrency import shared_property
from lawledger.operators.merge import IdSet
from lawledger.sources.tables import Tables


@dataclass
class ChangeScope:
    """The history rows referenced by keys from `changed_history`. If `keys` is None, every row counts as changed."""

    history: Tables
    keys: DataFrame | None
    _ids: dict[str, IdSet] = field(default_factory=dict)

    def tables(self, id_column: str, *table_names: str) -> Tables:
        """Return the history of the changed laws, with the given tables filtered to the changed ids."""
        return self._local.with_views(
            **{name: self.among(self._local[name], id_column) for name in table_names}
        )

    def among(
        self, df: DataFrame, id_column: str, named: str | None = None
    ) -> DataFrame:
        """Filter `df` to the changed ids. Pass `named` if its id column has a different name."""
        if self.keys is None:
            return df
        if id_column not in self._ids:
            self._ids[id_column] = IdSet(self.keys, id_column)
        return self._ids[id_column].select(df, named or id_column)

    @shared_property
    def _local(self) -> Tables:
        return self.history if self.keys is None else self.history.of_laws(self.keys)

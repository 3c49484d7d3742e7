"""Track the completion status and lineage of a store's layers.

Each table has a completion marker that records its origin. All markers in a step are cleared before
the first table is written, so a partially completed step never appears complete.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from intake_analytics.plans.weekly.tables import LAYERS
from intake_analytics.sources.store import Store, Table, IncompleteWriteError


def get_layer_lineage(store: Store, layer: str) -> str:
    """What a finished layer was built from; empty if it is absent or unfinished."""
    origins = {store.marker(f"origins/{table}").read_text() for table in LAYERS[layer]}
    return "" if "" in origins else " and ".join(sorted(origins))


def require_complete_layer(store: Store, layer: str) -> str:
    """Return the lineage of a layer before reading it; raise if it is missing or incomplete."""
    if lineage := get_layer_lineage(store, layer):
        return lineage
    raise IncompleteWriteError(
        f"The {layer} layer is absent or unfinished; build it first"
    )


@contextmanager
def writing(store: Store, tables: Iterable[Table], origin: str) -> Iterator[None]:
    """Clear the tables' completion markers and set them to ``origin`` only if the block succeeds."""
    markers = [store.marker(f"origins/{table}") for table in tables]
    for marker in markers:
        marker.write_text("")
    yield
    for marker in markers:
        marker.write_text(origin)

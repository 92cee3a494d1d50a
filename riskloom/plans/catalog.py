"""Registry of predefined queries by name, used by the CLI."""

import inspect

from riskloom.plans import (
    estimates,
    exploration,
    features,
    ingest,
    samples,
    scoring,
    streams,
    training,
)

QUERIES = {
    name: function
    for module in (
        ingest,
        exploration,
        features,
        samples,
        estimates,
        scoring,
        streams,
        training,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

"""Registry of all predefined queries, keyed by name."""

import inspect

from feedloom.queries import (
    firehose,
    frames,
    history,
    live,
    models,
    samples,
    social,
    transport,
)

QUERIES = {
    name: function
    for module in (transport, frames, history, live, samples, models, social, firehose)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

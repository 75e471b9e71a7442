"""Registry of predefined queries, for lookup by name at runtime."""

import inspect

from tickloom.queries import bronze, gold, market, monitoring, silver, streams

QUERIES = {
    name: query
    for module in (bronze, silver, gold, monitoring, market, streams)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

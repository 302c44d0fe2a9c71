"""A trigram language model that is trained, stored and queried in shards; ``model`` is the entry point."""

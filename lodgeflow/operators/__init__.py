"""Pure DataFrame transformations. Readers and writers live in ``lodgeflow.sources``."""

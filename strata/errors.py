"""Errors raised before any table is written."""


class SchemaMismatchError(ValueError):
    """A source's columns or types differ from the schema it is declared with."""


class MissingColumnError(ValueError):
    """A step needs a column that its input does not have."""


class MergeCardinalityError(RuntimeError):
    """Several source rows match one target row in an upsert.

    Raised before the merge writes anything, so the target stays as it was.
    """

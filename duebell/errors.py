"""Exceptions raised by duebell jobs."""


class SourceError(RuntimeError):
    """The source data is invalid or unavailable."""


class SourceUnreachableError(SourceError):
    """A source folder, table or database cannot be opened."""


class SchemaMismatchError(SourceError):
    """A table or feed file does not match its declared schema."""


class ExportIncomplete(RuntimeError):
    """Some feeds in an export failed. The remaining feeds were published."""

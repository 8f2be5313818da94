"""SQL quoting for statements that do not support bind parameters, such as view definitions."""


def quote_identifier(name: str) -> str:
    """Quote each part of a dot-separated identifier with backticks."""
    return ".".join(backticked(part) for part in name.split("."))


def backticked(text: str) -> str:
    """Quote a single identifier or path with backticks."""
    return "`" + text.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

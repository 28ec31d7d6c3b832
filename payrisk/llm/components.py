"""Connected components, shared with the rest of the library."""

from payrisk.operators.components import connected_components

__all__ = ["connected_components"]

"""Table operators that add semantics or scale beyond a single Spark call."""

"""Analytics implemented as DataFrame transformations. Duplicate rows are counted unless stated otherwise."""

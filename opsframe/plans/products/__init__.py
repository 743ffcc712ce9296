"""Key-value product table: typed JSON items, ordered changes, secondary indexes, pagination and capacity costs."""

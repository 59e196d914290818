"""Writers for post files, tables, image stores and topics."""

"""Writers: headerless TSV folders and stored tables."""

"""Writers: files, catalog tables and external stores."""

"""Reading fetch tables and JSON folders; landing, staging and fetching documents."""

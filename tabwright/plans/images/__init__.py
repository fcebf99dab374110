"""Plant images: manifest ingestion, prediction requests and single-label classification."""

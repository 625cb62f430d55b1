"""Entity resolution for towns, products and sales whose spellings still differ after cleaning."""

"""Names of the cinema business that the profiles are built around."""

# The five cinema cities, in the order reports list them.
CINEMA_CITIES: tuple[str, ...] = (
    "Bay Hollow",
    "Lakemoor",
    "Stone Hill",
    "Coral Point",
    "Sea Gate",
)

# Locations without a cinema and the cinema city their residents use.
LOCATION_ALIASES: dict[str, str] = {"Bridge Farm": "Lakemoor"}

# Genres whose share per search-list length is tracked by default.
TRACKED_GENRES: tuple[str, ...] = ("Drama", "Action", "Comedy", "Family", "Documentary")

"""Raw label values sent by the add-ons and the partner. They are always matched exactly."""

# Events for enabling or disabling the whole experiment.
ENABLED = "enabled"
DISABLED = "disabled"

# Search add-on lifecycle and usage events.
PARTNER_ENABLED = "partnerEnabled"
PARTNER_DISABLED = "partnerDisabled"
PARTNER_INSTALLED = "partnerInstalled"
PARTNER_UNINSTALLED = "partnerUninstalled"
ENGINE_VISITED = "engineVisited"
RESULT_VISITED = "resultVisited"

# Container experiment events.
OPEN_TAB = "open-tab"

# Selection types: the outcome of an interaction with the partner's search box.
TO_SEARCH_PAGE = "query"
AUTOCOMPLETE = "autocomplete"
RESULT_SELECTION_TYPES = ("enter", "click")
SEARCH_SELECTION_TYPES = (TO_SEARCH_PAGE, *RESULT_SELECTION_TYPES)

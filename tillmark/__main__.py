from tillmark.cli import main

raise SystemExit(main())
